"""Filter audit and collocations against brute force, and main-text extraction on pages written for the test."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from lintas.llm import collocations, filter_audit, html_extraction

DOCUMENTS = "doc_id long, text string, source string, lang string, part string, failed int, phrase string, n int"


def documents(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", 7, "y", 3) for r in rows], DOCUMENTS)


def simulated_audit(rows, labels):
    """Apply the five filters one after another in every order."""
    first = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    judged = []
    for doc_id, text, source, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        fails = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text or "")) > 5 * len(text or ""),
            "D": bool(re.search(r"[#$%&*|]", text or "")), "E": doc_id is not None and first[text or ""] < doc_id}
        judged.append((source or "", fails, *labels.get(doc_id, (0, 0))))
    out, removals = [], Counter()
    for part in {j[0] for j in judged}:
        own = [j for j in judged if j[0] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [j for j in left if j[1][name]], [j for j in left if not j[1][name]]
                removals[part, name] += len(gone)
                out.append((part, "".join(order), step, len(left), len(gone), sum(j[1][name] for j in own) - len(gone),
                            sum(j[1][name] and sum(j[1].values()) == 1 for j in own), sum(j[2] for j in gone),
                            sum(j[3] for j in gone)))
    return sorted((*row, removals[row[0], row[1][row[2] - 1]]) for row in out)


def test_audit_equals_applying_the_filters_in_every_order(spark):
    pick = random.Random(5)
    words = [f"w{i}" for i in range(90)] + ["LOUD", "a&b", "#1"]
    texts = [" ".join(pick.choices(words[:pick.choice((20, 90, 93))], k=pick.choice((5, 49, 50, 80)))) for _ in range(40)]
    texts += [None, "", " \t\n", "é" * 30 + "A", "word " * 300_000]
    rows = [(i % 190 if i % 17 else None, pick.choice(texts), pick.choice(("a", "b", "", None)), "en") for i in range(200)]
    labels = {i: (pick.randint(0, 1), pick.randint(0, 1)) for i in range(0, 190, 2)}
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(documents(spark, rows), marks)
    assert sorted(map(tuple, got.collect())) == simulated_audit(rows, labels)
    assert filter_audit.audit_filters(documents(spark, []), marks).isEmpty()


def test_shapley_sums_share_out_all_removals():
    values = filter_audit.coalition_values(np.arange(64).reshape(2, 32))
    assert (filter_audit.shapley_sums(values).sum(axis=1) == 120 * values[:, 31]).all()


def counted_phrases(rows, support, top):
    """Count every phrase of every text in one dictionary."""
    counts, total = defaultdict(Counter), Counter()
    for _, text, _, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= support}
        inside = {q[i:i + n] for q, a in often.items() for n in range(2, len(q)) for i in range(len(q) - n + 1)
                  if 100 * a >= 80 * often[q[i:i + n]]}
        scored = []
        for p in often.keys() - inside:
            score, k = min((2_000_000 * often[p] // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -often[p], " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, total[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_collocations_equal_a_plain_count(spark, shards):
    pick = random.Random(shards)
    words = ["new", "York", "city", "of", "the", "é\x1cx", "東京", "a"]
    mark = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", " ? "]
    rows = [(i, "".join(pick.choice(words) + pick.choice(mark) for _ in range(pick.choice((1, 9, 60)))), "s",
             pick.choice(("en", "en", None, ""))) for i in range(150)]
    rows += [(1, None, "s", "en"), (2, "", "s", "none"), (3, "on and on " * 60_000, "s", "long"), (None, "!?", None, None)]
    got = collocations.collocations(documents(spark, rows).repartition(5), support=12, top=40, shards=shards)
    assert sorted(map(tuple, got.collect())) == counted_phrases(rows, 12, 40)
    assert collocations.collocations(documents(spark, [])).isEmpty()


def test_full_candidate_filter_changes_nothing(spark, monkeypatch):
    rows = [(i, f"left hand {i % 7} right hand {i % 3}", "s", "en") for i in range(60)]
    monkeypatch.setattr(collocations, "RANGE_BITS", 8)
    got = collocations.collocations(documents(spark, rows), support=15)
    assert sorted(map(tuple, got.collect())) == counted_phrases(rows, 15, 2000)


# Pages made up for these tests, each with the text that a reader would call the article.
LONG = "The river rose again last night, and the lower town was closed. Nobody was hurt, said the mayor; boats are ready."
PAGES = {
    "marked parts": (f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar">
        <header><h1>Daily Paper</h1></header><nav><ul><li><a href=/>Home</a></ul></nav>
        <div class="cookie-notice"><p>{LONG}</p></div><article><header><h1>Flood &amp; rain</h1></header><p>{LONG}
        <p>Short.<aside>{LONG}</aside><ul><li>One<li>Two</ul><form><p>{LONG}</p></form></article>
        <div id="comments"><article><p>{LONG}</p></article></div><footer>&copy; Paper</footer></body></html>""",
                     f"Flood & rain\n\n{LONG}\n\nShort.\n\nOne\n\nTwo"),
    "only tag paths tell": (f"""<body><table><tr><td><a href=1>News</a><td><a href=2>Sport today</a></table>
        <div><div><h2>Flood</h2><p>{LONG}</p><p>{LONG}</p><p>Yes.</p></div></div><ul><li><a href=3>More on floods</a></ul>""",
                            f"Flood\n\n{LONG}\n\n{LONG}\n\nYes."),
    "script with tags": ("<article><p>a<script>var t='</p><p>no';</script> b<br>c&nbsp;&#100;</p><!-- <p>no</p> --></article>",
                         "a\n\nb c d"),
    "broken markup": ("<div><article><p><b>One<br><p>Two <i>three</b></i> four</div></p></span>", "One\n\nTwo three four"),
    "advert inside a sentence": ("<main><p>We <span class='ad'>BUY NOW</span> walk.</p></main>", "We walk."),
    "menu only": ("<nav>Home</nav><footer>End</footer>", ""),
    "plain text": ("no markup &lt; here", "no markup < here"),
    "empty": ("", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, text = PAGES[name]
    assert html_extraction.main_text(html) == text


def test_deep_and_long_pages_take_linear_time():
    assert html_extraction.main_text("<div>" * 50_000 + "deep") == "deep"
    assert len(html_extraction.main_text("<article>" + "<p>Some words, again." * 100_000)) == 100_000 * 20 - 2


def test_every_page_has_a_row(spark):
    rows = [(1, "u", "<p>x y"), (1, "u", "<p>x y"), (None, None, None), (2, "v", "")]
    pages = spark.createDataFrame([(*r, "t") for r in rows], "page_id long, url string, html string, text string")
    got = html_extraction.extract_main_text(pages).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, "u", "x y", 3), (1, "u", "x y", 3), (None, None, "", 0), (2, "v", "", 0)], key=str)
    assert html_extraction.extract_main_text(pages.limit(0)).isEmpty()
