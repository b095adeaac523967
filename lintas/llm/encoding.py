"""Token ids of whole texts from public tokenizer files, with the ids of words remembered.

Both supported files never merge pieces across the start of a word, nor from a letter to the comma or full stop
behind it.  A text's ids are therefore those of its words in sequence.  Most words repeat: a block of texts is cut
at spaces, its distinct words are looked up or encoded once, and the ids of all texts are gathered in numpy.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

# Characters with the Unicode property White_Space, as the tokenizers' patterns understand it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = r"[^\W\d_]+(?![^ \n.,])"
# Tokenizer file: the units of its texts.
FILES = {
    "byte_bpe_50k.json": re.compile(f" ?{WORD}| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"),
    "word_bpe_49k.json": re.compile(f"{WORD}|[^{SPACE}]+"),
}
# Texts are encoded in blocks of about this many bytes: the larger, the fewer distinct words to look up.
BLOCK_BYTES = 8_000_000
# Words whose ids are gathered at once.
GATHERED = 250_000
# What a Python worker remembers, about 200 bytes each: units with their ids, in two generations of this size, and
# half as many words made of several units.  Fewer take less memory and more time; the ids are the same.
REMEMBERED = 500_000


class Encoder:
    """Encodes texts to 16-bit ids; ``name`` is one of ``FILES`` in ``folder`` (default ``TOKENIZER_DIR``)."""

    def __init__(self, name: str, folder: str | None = None, remembered: int = REMEMBERED):
        self.remembered = remembered
        self.pattern = FILES[name]
        self.spaced = " " in self.pattern.pattern[:2]  # the space before a word is part of its ids
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core already
        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
        self.tokenizer, self.plain = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.special = "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        # Lower-case ASCII letters need neither normalisation nor another cut.
        self.plain.normalizer = None
        self.plain.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("ids need more than 16 bits")
        self.units: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _learn(self, units: list[str]) -> None:
        if len(self.units) + len(units) > self.remembered:
            self.older, self.units = self.units, {}
        simple = [u for u in units if u.isascii() and u.lstrip(" ").isalpha() and (self.spaced or u.islower())]
        others = list(set(units).difference(simple))
        for tokenizer, some in ((self.plain, simple), (self.tokenizer, others)):
            for first in range(0, len(some), 10_000):
                part = some[first:first + 10_000]
                for unit, code in zip(part, tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                    self.units[unit] = array("H", code.ids).tobytes()

    def _codes(self, words: list[str]) -> list[bytes]:
        """Ids of each word, as the bytes of 16-bit integers."""
        codes = list(map(self.units.get, words))
        parts = {}
        for i in [i for i, c in enumerate(codes) if c is None]:
            codes[i] = self.words.get(words[i])
            if codes[i] is None and words[i] in self.older:
                codes[i] = self.units[words[i]] = self.older[words[i]]
            elif codes[i] is None:
                parts[i] = self.pattern.findall(words[i])
        needed = set(chain.from_iterable(parts.values()))
        found = {u: self.older[u] for u in needed & self.older.keys()}
        self.units.update(found)
        found |= {u: self.units[u] for u in needed & self.units.keys()}
        self._learn(list(needed - found.keys()))
        if len(self.words) + len(parts) > self.remembered // 2:
            self.words.clear()
        for i, own in parts.items():
            codes[i] = b"".join([found[u] if u in found else self.units[u] for u in own])
            if len(own) > 1:
                self.words[words[i]] = codes[i]
        return codes

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text as unsigned 16-bit integers; a null text has none."""
        texts = texts.cast(pa.string()).fill_null("")
        special = pc.match_substring_regex(texts, self.special).to_numpy(zero_copy_only=False)
        if self.spaced:  # a word that starts a line keeps the line feed
            split = pc.split_pattern(pc.replace_substring(texts, "\n", " \n"), " ")
        else:  # white space and the case of letters do not matter
            split = pc.split_pattern(pc.replace_substring(pc.ascii_lower(texts), "\n", " "), " ")
        starts = split.offsets.to_numpy()
        coded = split.values.dictionary_encode()
        words, index = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        apart: set[int] = set()
        if self.spaced:
            # Longer runs of white space are cut differently; such texts go through the pattern as a whole.
            inner = pc.utf8_ltrim(words, "\n")
            odd = pc.or_(pc.equal(inner, ""), pc.not_equal(pc.utf8_trim_whitespace(inner), inner)).to_numpy(
                zero_copy_only=False)[index]
            # The first word of a text has no space before it, may be empty, and may start with white space.
            firsts = words.take(pa.array(index[starts[:-1]]))
            odd[starts[:-1]] = pc.not_equal(pc.utf8_rtrim_whitespace(firsts), firsts).to_numpy(zero_copy_only=False)
            apart.update((np.searchsorted(starts, np.flatnonzero(odd), side="right") - 1).tolist())
            index[starts[:-1]] = np.arange(len(words), len(words) + len(firsts))
            spaced = pc.if_else(pc.starts_with(words, "\n"), words, pc.binary_join_element_wise("", words, " "))
            words = pa.concat_arrays([spaced, firsts])
        codes = self._codes(words.to_pylist())
        pool = np.frombuffer(b"".join(codes), np.uint16)
        sizes = np.fromiter(map(len, codes), np.int32, len(codes)) // 2
        begin = np.cumsum(sizes, dtype=np.int32) - sizes
        del codes, words, split, coded
        parts, done = [], 0
        ends = np.zeros(len(index) + 1, np.int64)
        for first in range(0, len(index), GATHERED):
            some = index[first:first + GATHERED]
            length = sizes[some]
            upto = np.cumsum(length)
            ends[first + 1:first + 1 + len(some)] = done + upto
            parts.append(pool[np.arange(upto[-1]) + np.repeat(begin[some] - (upto - length), length)])
            done += int(upto[-1])
        ids, bounds = np.concatenate([np.empty(0, np.uint16), *parts]), ends[starts]
        out = [ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        for i in apart:
            out[i] = np.frombuffer(b"".join(self._codes(self.pattern.findall(texts[i].as_py()))), np.uint16)
        for i in np.flatnonzero(special):
            out[i] = np.array(self.tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False).ids, np.uint16)
        return out


@lru_cache(maxsize=1)
def shared_encoder(name: str, folder: str | None = None, remembered: int = REMEMBERED) -> Encoder:
    """The encoder of this process; tasks that run one after another in a worker share what it remembers."""
    return Encoder(name, folder, remembered)
