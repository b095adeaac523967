"""Language identification with unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.  A word's probability in a
language is the sum over all ways to cut it into pieces, computed with the forward algorithm; a text's is the
product over its words.  The piece probabilities are learned by expectation-maximisation, whose expected piece
counts come from the same sums.

Words are runs of letters in lower case.  All distinct words of one length are computed together in numpy.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import held_out, sample_rows, text_blocks

LETTERS = re.compile(r"[^\W\d_]+")
WORD_START = "▁"
# Longer runs of letters are cut into parts of this length, so that products of probabilities stay in range.
LONGEST_PART = 40
LONGEST_PIECE = 16
BASE = np.uint64(0x9E3779B97F4A7C15)
UNKNOWN = "und"
# Labelled rows that the model is fitted on, at most about this many however large the corpus is.
TRAINING_ROWS = 4_000


def vocabulary(path: str) -> list[str]:
    """Lower-case pieces of letters, with or without a word start, of a sentencepiece model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if len(p) <= LONGEST_PIECE and (p.removeprefix(WORD_START) or "a").isalpha())


def word_parts(text: str) -> list[str]:
    """Runs of letters in lower case, cut where they are longer than ``LONGEST_PART``."""
    words = LETTERS.findall(text.lower())
    if not "".join(words).isalpha():  # the pattern also takes fractions, raised digits and Roman numerals
        words = "".join(c if c.isalpha() else " " for c in " ".join(words)).split()
    if any(len(w) > LONGEST_PART for w in words):
        words = [w[i:i + LONGEST_PART] for w in words for i in range(0, len(w), LONGEST_PART)]
    return words


class Lattice:
    """Piece indexes of all substrings of words, and sums over their segmentations."""

    def __init__(self, pieces: list[str]):
        hashes = np.array([self._hash(p) for p in pieces], np.uint64)
        self.order = np.argsort(hashes)
        self.hashes, self.size = hashes[self.order], len(pieces)
        self.longest = max(map(len, pieces))

    @staticmethod
    def _hash(piece: str) -> int:
        value = 0
        for char in piece:
            value = (value * int(BASE) + ord(char)) % (1 << 64)
        return value

    def spans(self, words: list[str]) -> list[np.ndarray]:
        """For each length k from 1: the piece index of every substring of that length, or ``size`` for none.

        All words have one length.  A single character without a piece counts as the index ``size + 1``.
        """
        codes = np.array([[ord(c) for c in WORD_START + w] for w in words], np.uint64)
        length, value, out = codes.shape[1], np.zeros_like(codes), []
        for k in range(1, min(self.longest, length) + 1):
            value = value[:, :length - k + 1] * BASE + codes[:, k - 1:]
            at = np.minimum(np.searchsorted(self.hashes, value), self.size - 1)
            missing = self.size + (k == 1)
            out.append(np.where(self.hashes[at] == value, self.order[at], missing))
        return out

    @staticmethod
    def forward(spans: list[np.ndarray], chance: np.ndarray) -> np.ndarray:
        """Sums over segmentations of each prefix: (words, prefix length, languages)."""
        words, length = spans[0].shape
        total = np.zeros((words, length + 1, chance.shape[1]))
        total[:, 0] = 1
        for end in range(1, length + 1):
            for k in range(1, min(len(spans), end) + 1):
                total[:, end] += total[:, end - k] * chance[spans[k - 1][:, end - k]]
        return total

    def expected(self, words: list[str], weight: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """Expected count of each piece over all segmentations of words that occur ``weight`` times."""
        spans = self.spans(words)
        ahead = self.forward(spans, chance)
        length = spans[0].shape[1]
        behind = np.zeros_like(ahead)
        behind[:, length] = 1
        counts = np.zeros_like(chance)
        scale = weight / np.maximum(ahead[:, length], 1e-300)
        for start in range(length - 1, -1, -1):
            for k in range(1, min(len(spans), length - start) + 1):
                piece = spans[k - 1][:, start]
                step = chance[piece] * behind[:, start + k]
                behind[:, start] += step
                for lang in range(chance.shape[1]):
                    counts[:, lang] += np.bincount(piece, (ahead[:, start] * step * scale)[:, lang], len(chance))
        return counts

    def log_chance(self, words: list[str], chance: np.ndarray) -> np.ndarray:
        """Log probability of each word in each language; words may have any lengths."""
        out = np.zeros((len(words), chance.shape[1]))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for n in np.unique(lengths):
            rows = np.flatnonzero(lengths == n)
            for part in np.array_split(rows, len(rows) // 20_000 + 1):
                sums = self.forward(self.spans([words[i] for i in part]), chance)
                out[part] = np.log(np.maximum(sums[:, -1], 1e-300))
        return out


def fit(docs: DataFrame, pieces: list[str], rows: int = TRAINING_ROWS, rounds: int = 3) -> dict | None:
    """Learn piece probabilities on about ``rows`` rows with text and language that are not held out."""
    usable = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts: dict[str, Counter] = {}
    for lang, text in sample_rows(usable, "doc_id", rows).select("lang", "text").toLocalIterator():
        counts.setdefault(lang, Counter()).update(word_parts(text))
    langs = sorted(lang for lang, words in counts.items() if words)
    if not langs:
        return None
    lattice = Lattice(pieces)
    by_length: dict[int, list[str]] = {}
    for word in sorted(set().union(*(counts[lang] for lang in langs))):
        by_length.setdefault(len(word), []).append(word)
    # Two more rows stand for "no such piece", with chance zero, and "a character without a piece".
    chance = np.full((len(pieces) + 2, len(langs)), 1 / len(pieces))
    chance[-2], chance[-1] = 0, 1e-7
    for _ in range(rounds):
        total = np.zeros_like(chance)
        for words in by_length.values():
            weight = np.array([[counts[lang][w] for lang in langs] for w in words], float)
            total += lattice.expected(words, weight, chance)
        total = total[:-2] + 0.1
        chance[:-2] = total / total.sum(axis=0)
    return {"langs": langs, "chance": chance, "pieces": pieces}


def identify(docs: DataFrame, model: dict | None) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every document, read as a whole.

    ``score`` is the probability of the predicted language per word, among the learned ones.  A text that is
    null or has no letter, and every text when there is no model, is ``und`` with score 0.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(model["pieces"]) if model else None
        for block in text_blocks(batches):
            index: dict[str, int] = {}
            ids, sizes = [], []
            for text in block.column("text") if model else ():
                words = word_parts(text.as_py() or "")
                ids.append(np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, len(words)))
                sizes.append(len(words))
            best, score = np.full(block.num_rows, -1), np.zeros(block.num_rows)
            if index:
                table = lattice.log_chance(list(index), model["chance"])
                for i, of in enumerate(ids):
                    if len(of):
                        mean = table[of].mean(axis=0)
                        best[i] = int(mean.argmax())
                        score[i] = 1 / np.exp(mean - mean.max()).sum()
            names = [model["langs"][b] if b >= 0 else UNKNOWN for b in best] if model else [UNKNOWN] * len(best)
            yield pa.record_batch([block.column("doc_id"), block.column("held_out"), pa.array(names, pa.string()),
                                   pa.array(score)], ["doc_id", "held_out", "lang_pred", "score"])

    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, lang_pred string, score double")


def identify_languages(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Learn from the labelled documents and predict all; the vocabulary lies in ``tokenizer_dir``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return identify(docs, fit(docs, vocabulary(os.path.join(folder, "piece_bpe_32k.model"))))
