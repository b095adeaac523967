"""Corpus operators on small tables against brute-force versions."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from lintas.llm import decontamination, language_id, line_dedup, packing, quality_classifier, quality_rules, simhash
from lintas.llm import token_store


def words(rnd, n):
    return " ".join("".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 7))) for _ in range(n))


def groups(nodes, near):
    """Smallest reachable node of each node, by repeated merging."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if near(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_simhash_groups_equal_brute_force(docs):
    rnd = random.Random(1)
    rows = []
    for i in range(40):
        base = words(rnd, 80)
        rows += [(len(rows), base), (len(rows) + 1, base.upper())]
        for _ in range(3):
            changed = base.split()
            changed[rnd.randrange(80)] = "zz"
            rows.append((len(rows), " ".join(changed)))
    rows += [(900, None), (901, ""), (902, " \t\n"), (903, "one two"), (903, "one two"), (None, "One  two")]
    prints = {}
    for i, text in rows:
        w = (text or "").lower().split()
        shingles = [" ".join(w[j:j + 3]) for j in range(len(w) - 2)] or ([" ".join(w)] if w else [])
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    nodes = [i for i, _ in rows if i is not None]
    expected = groups(sorted(set(nodes)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = simhash.digest(simhash.near_duplicates(docs(rows))).collect()
    assert len(got) == len(rows)
    for r in got:
        assert int(r.fingerprint, 16) == prints[r.doc_id]
        assert r.component_id == (903 if r.doc_id is None else expected[r.doc_id])
    assert len(set(expected.values())) < len(expected) - 50  # the 40 upper-case copies, and near copies
    kept = sorted(r.doc_id for r in simhash.without_near_duplicates(docs(rows)).collect())
    assert kept == sorted(set(expected.values()))


def test_one_row_stays_of_copies_with_shared_or_missing_ids(docs):
    rnd = random.Random(4)
    a, b, c, d = (words(rnd, 60) for _ in range(4))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (3, c), (None, d), (None, d), (None, a)]
    kept = simhash.without_near_duplicates(docs(rows))
    assert kept.columns == docs([]).columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, a), (2, b), (3, c), (None, d)])


def test_links_of_one_large_bucket_connect_it():
    rnd = np.random.default_rng(2)
    prints = np.unique(np.uint64(7) ^ (np.uint64(1) << rnd.integers(0, 64, 500).astype(np.uint64)))
    links = simhash.linked_pairs(np.zeros(len(prints), np.int64), prints, 3)
    assert len(links) == len(prints) - 1


def test_leaks_equal_brute_force(docs, spark):
    rnd = random.Random(3)
    items = [(i, words(rnd, n)) for i, n in enumerate([5, 6, 14, 30, 60, 200])] + [(8, None), (9, "too short here")]
    rows = []
    for i, text in items[:6]:
        w = text.split()
        rows.append((len(rows), f"{words(rnd, 3000)} {text.upper().replace(' ', ', ')} {words(rnd, 50)}"))
        for cut in (0.05, 0.15, 0.3):
            rows.append((len(rows), f"{words(rnd, 100)} {' '.join(w[:len(w) - int(cut * len(w))])} {words(rnd, 100)}"))
    rows += [(90, None), (91, ""), (92, "too short here"), (93, words(rnd, 500)), (0, rows[0][1])]

    def shingles(text):
        w = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)}

    expected = {(d, i) for d, t in rows for i, q in items
                if shingles(q) and len(shingles(q) & shingles(t)) / len(shingles(q)) >= 0.8}
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_leaks(docs(rows), bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected and len(got) == len(expected) > 6
    clean = decontamination.without_leaks(docs(rows), bench)
    assert {r.doc_id for r in clean.collect()} == {d for d, _ in rows} - {d for d, _ in expected}
    assert clean.columns == docs([]).columns


def covered_lines(rows, limit):
    """Lines to delete: in a run of at least ``limit`` words that an earlier place repeats, blank lines left out."""
    flat = [(d, n, line) for d, text in rows for n, line in enumerate((text or "").split("\n")) if line.split()]
    gone = set()
    for i in range(len(flat)):
        for j in range(i):
            size = total = 0
            while (i + size < len(flat) and flat[i + size][0] == flat[i][0] and flat[j + size][0] == flat[j][0]
                   and flat[i + size][2] == flat[j + size][2]):
                total += len(flat[i + size][2].split())
                size += 1
            if total >= limit:
                gone.update(flat[i + k][:2] for k in range(size))
    return gone


def test_repeated_lines_equal_brute_force(docs):
    rnd = random.Random(4)
    pool = [words(rnd, rnd.randint(1, 30)) for _ in range(25)]
    passages = [[rnd.choice(pool) for _ in range(rnd.randint(2, 12))] for _ in range(6)]
    rows = []
    for i in range(40):
        lines = []
        for _ in range(rnd.randint(0, 4)):
            lines += rnd.choice([rnd.choice(passages), [words(rnd, 5)], [""], [rnd.choice(pool)]])
        rows.append((i, "\n".join(lines)))
    rows += [(50, None), (51, ""), (52, rows[3][1]), (53, "\n".join([words(rnd, 60)] * 3))]
    gone = covered_lines(rows, 50)
    got = {r.doc_id: r for r in line_dedup.delete_repeated_lines(docs(rows)).collect()}
    assert len(got) == len(rows) and gone
    for i, text in rows:
        kept = [line for n, line in enumerate((text or "").split("\n")) if (i, n) not in gone and line.split()]
        assert [line for line in (got[i].text or "").split("\n") if line.split()] == kept, i
    assert got[50].text is None and got[51].text == ""


def test_packing_round_trip(docs):
    rnd = random.Random(5)
    rows = [(i, words(rnd, rnd.choice([0, 3, 40, 300, 2500]))) for i in range(60)] + [(70, None), (None, "a b"), (3, "x")]
    pieces = packing.pack_documents(docs(rows).repartition(3)).toPandas()
    sizes = pieces.groupby("sequence_id").length.sum()
    assert sizes.max() <= 2048 and (~sizes.isin(packing.TIERS)).sum() <= 3
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        assert (window.offset == window.length.cumsum() - window.length).all()
    assert (pieces.groupby("step_group").length.sum() <= packing.STEP_TOKENS).all()
    assert (pieces.groupby("step_group").tier.nunique() == 1).all()
    encoder = packing.shared_encoder("byte_bpe_50k.json").tokenizer
    unique = pieces[pieces.doc_id.between(4, 80)].sort_values("start").groupby("doc_id")
    for i, text in rows[4:61]:
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in unique.get_group(i).ids])
        assert ids.tolist() == encoder.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
    assert pieces.length.sum() == sum(len(encoder.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in rows)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_tokenizer(name):
    import pyarrow as pa

    rnd = random.Random(6)
    texts = ["", "a  b\n\n c ,. x's don't\t\tq  ", "½2½ Ⅳx", "\nabc\nDef. G\n", "<|endoftext|> x", "中文 字。", "ΟΔΟΣ. Σς"]
    texts += ["".join(rnd.choice(" \n\t.,'sSéÉ1½a\xa0́Σ!-") for _ in range(30)) for _ in range(500)]
    encoder = packing.shared_encoder(name)
    for text, ids in zip(texts, encoder.encode(pa.array(texts))):
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_token_store_round_trip_and_keyed_access(docs):
    rnd = random.Random(7)
    rows = [(i * 3 - 50, words(rnd, i % 40)) for i in range(300)] + [(1000, None), (1001, "b"), (1001, "a"), (None, "c")]
    shards = token_store.write_store(docs(rows))
    read = sorted(token_store.read_store(shards).collect(), key=lambda r: r.start)
    tokenizer = token_store.shared_encoder("word_bpe_49k.json").tokenizer
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert [r.doc_id for r in read] == [i for i, _ in ordered]
    start = 0
    for r, (_, text) in zip(read, ordered):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [token_store.END_ID]
        assert r.start == start and np.frombuffer(r.ids, "<u4").tolist() == ids
        start += len(ids)
    opened = [token_store.Shard(r.path) for r in shards.collect()]
    found = [s.get(-50 + 3 * 17) for s in opened]
    assert sum(f is not None for f in found) == 1
    assert all(s.get(5_000_001) is None for s in opened)


def test_statistics_and_monotonic_forest():
    rnd = random.Random(8)
    text = "\n".join([words(rnd, 8), "a b c d", "", "x y", "a b c d", " ", "é #$ a b c"])
    w = text.split()
    windows = Counter(zip(w, w[1:], w[2:]))
    repeated = {i + k for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for k in range(3)}
    assert quality_rules.statistics(text)[0] == [len(w), len("".join(w)), 2, 1, len(repeated)]
    assert quality_rules.statistics(None)[0] == [0] * 5
    draw = np.random.default_rng(9)
    x = draw.random((4000, 2))
    y = ((x[:, 0] < 0.5) ^ (draw.random(4000) < 0.1)).astype(float)
    forest = quality_rules.Forest.fit(x, y, [-1, 0], trees=30, depth=3)
    assert ((forest.score(x) > 0.5) == (x[:, 0] < 0.5)).mean() > 0.97
    for other in (0.1, 0.5, 0.9):
        line = np.column_stack([np.linspace(0, 1, 200), np.full(200, other)])
        assert (np.diff(forest.score(line)) <= 1e-12).all()


def test_segmentation_sums_equal_enumeration():
    pieces = ["▁", "▁a", "a", "b", "ab", "ba", "▁ab"]
    lattice = language_id.Lattice(pieces)
    chance = np.random.default_rng(1).random((len(pieces) + 2, 2))
    chance[-2] = 0

    def total(rest, lang):
        if not rest:
            return 1.0
        return sum(chance[i, lang] * total(rest[len(p):], lang) for i, p in enumerate(pieces) if rest.startswith(p))

    for word in ("abba", "a", "babab"):
        assert np.allclose(np.exp(lattice.log_chance([word], chance)[0]), [total("▁" + word, k) for k in (0, 1)])
    counts = lattice.expected(["ab"], np.ones((1, 2)), chance)
    lengths = np.array([len(p) for p in pieces])
    assert np.allclose((counts[:-2] * lengths[:, None]).sum(axis=0), 3)


def test_models_on_held_out_documents(spark, sf001):
    documents, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    langs = language_id.identify_languages(documents).join(documents.select("doc_id", "lang"), "doc_id").where("held_out")
    assert langs.where("lang = lang_pred").count() >= 0.97 * langs.count()
    model = quality_classifier.fit(documents, labels)
    scored = quality_classifier.score(documents, model).join(labels, "doc_id").where("held_out")
    assert scored.where("predicted = quality").count() >= 0.9 * scored.count()
    kept = quality_classifier.keep_good(documents, model)
    assert kept.count() == quality_classifier.score(documents, model).where("predicted = 1").count()
    judged = quality_rules.judge_documents(documents, labels).drop("quality").join(labels, "doc_id").where("not base_failed")
    assert judged.where("kept = (quality = 1)").count() >= 0.97 * judged.count()


def test_few_labels_in_a_large_corpus_are_all_used(docs, spark):
    rnd = random.Random(5)
    rows = [(i, words(rnd, 30) if i % 2 else " ".join(str(rnd.random()) for _ in range(10))) for i in range(4000)]
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    model = quality_classifier.fit(docs(rows), labels, rows=80)
    right = quality_classifier.score(docs(rows), model).where("(score > 0.5) = (doc_id % 2 = 1)").count()
    assert right >= 0.95 * len(rows)


def test_empty_tables(docs, spark):
    none = docs([])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    plain = none.selectExpr("doc_id", "text", "key lang")
    results = [
        simhash.near_duplicates(none), line_dedup.delete_repeated_lines(none), packing.pack_documents(none),
        token_store.store_and_read(none), language_id.identify_languages(plain), quality_rules.judge_documents(none, labels),
        quality_classifier.score(none, quality_classifier.fit(none, labels)),
        decontamination.find_leaks(none, spark.createDataFrame([], "item_id long, text string"))]
    assert [r.count() for r in results] == [0] * len(results)
