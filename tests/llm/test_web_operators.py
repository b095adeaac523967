"""WARC archives and URL filter."""

import base64
import gzip
import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from lintas.llm import url_filter, warc
from lintas.llm.files import open_file


@pytest.fixture
def pages(spark):
    def make(rows):
        return spark.createDataFrame(rows, "page_id long, url string, html string")
    return make


def test_archive_round_trip_with_revisits(pages):
    long, short = "<p>é</p>" * 200, "<p>x</p>"
    rows = [(1, "http://a.b/ä ?q\r\nX: 1", long), (2, None, long), (3, "u", short), (4, "u", short), (5, "u", None),
            (6, "u", long), (6, "u", long), (None, "u", long), (7, "u", "")]
    got = warc.archive_and_read(pages(rows)).collect()
    assert len(got) == len(rows)
    text = {i: t for i, _, t in rows}
    for r in got:
        payload = (text[r.page_id] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 6) if r.page_id in (1, 2) else ("response", None))


@pytest.mark.parametrize("packed", [True, False])
def test_damaged_archive_is_salvaged(tmp_path, packed):
    rnd = random.Random(1)
    records = [warc.record_bytes(i, f"http://h/{i}", rnd.randbytes(300), None, "2025-01-01T00:00:00Z") for i in range(8)]
    if not packed:
        records = [__import__("zlib").decompress(r, 31) for r in records]
    starts = [sum(map(len, records[:i])) for i in range(9)]
    data = bytearray(b"".join(records))
    data[starts[3] - 40] ^= 0xFF  # deliberately damaged
    data[starts[5]:starts[5] + 6] = b"\0" * 6  # deliberately damaged
    data = data[:-20]  # deliberately cut off
    (tmp_path / "a.warc").write_bytes(data)
    rows = list(warc.salvage(open_file(str(tmp_path / "a.warc"))))
    good = [r["record_id"] for r in rows if "gap" not in r]
    assert good == [f"<urn:page:{i}>" for i in (0, 1, 3, 4, 6)]
    gaps = [(r["first_byte"], r["end_byte"]) for r in rows if "gap" in r]
    assert gaps == [(starts[2], starts[3]), (starts[5], starts[6]), (starts[7], len(data))]
    assert sum(r["end_byte"] - r["first_byte"] for r in rows) == len(data)


def test_records_with_other_digests_and_shared_members_are_read(tmp_path):
    def record(i, digest):  # made up for the test
        plain = zlib.decompress(warc.record_bytes(i, "http://h/", b"text", None, "2025-01-01T00:00:00Z"), 31)
        return re.sub(rb"sha1:\w+", digest.encode(), plain)

    def read(data):
        (tmp_path / "a.warc.gz").write_bytes(data)
        return [r.get("record_id") or "gap" for r in warc.salvage(open_file(str(tmp_path / "a.warc.gz")))]

    sha256, md5 = hashlib.sha256(b"text"), hashlib.md5(b"text")
    good = [f"sha256:{sha256.hexdigest()}", f"SHA-256:{base64.b32encode(sha256.digest()).decode()}",
            f"sha256:{base64.b64encode(sha256.digest()).decode()}", f"md5:{md5.hexdigest()}", "blake3:abc"]
    records = [record(i, d) for i, d in enumerate(good)]
    ids = [f"<urn:page:{i}>" for i in range(len(good))]
    assert read(b"".join(records)) == read(gzip.compress(b"".join(records))) == ids
    wrong = record(9, f"sha256:{'0' * 64}")
    assert read(gzip.compress(records[0] + wrong + records[1]) + gzip.compress(records[2])) == [ids[0], "gap", *ids[1:3]]
    assert read(wrong) == read(gzip.compress(wrong)) == ["gap"]


def test_url_rules_and_model(pages):
    rnd = random.Random(2)
    rows = []
    for i in range(2000):
        good = rnd.random() < 0.6
        path = "news/" + str(rnd.randint(1, 999)) if good else "casino-win-" + str(rnd.randint(1, 999))
        host = rnd.choice(["good.org", "www.good.org"] if good else ["bad.com"]) if i % 2 else "other.net"
        rows.append((i, f"https://{host}/{path}", None))
    rows += [(3000, None, None), (3001, "no host", None), (3002, "HTTP://WWW.Good.ORG/x?y#z", None),
             (3003, "http://good.org", None), (3004, "http://notgood.org/a", None), (3005, "ftp://good.org/x/y/z", None)]
    got = {r.page_id: r for r in url_filter.judge_urls(
        pages(rows), {"good.org/": "allow", "bad.com/": "block", "good.org/x/y": "block"}).collect()}
    assert len(got) == len(rows)
    assert (got[3000].host, got[3000].path, got[3001].host) == ("", "", "")
    assert (got[3002].host, got[3002].path, got[3002].rule) == ("www.good.org", "/x", "good.org/")
    assert got[3003].rule is None and got[3004].rule is None
    assert (got[3005].rule, got[3005].verdict) == ("good.org/x/y", "block")
    judged = [(got[i].verdict == "allow") == ("news" in url) for i, url, _ in rows[:2000] if "other" in url]
    assert all(got[i].rule is None for i, url, _ in rows[:2000] if "other" in url)
    assert sum(judged) >= 0.99 * len(judged)
    assert url_filter.judge_urls(pages([]), {}).count() == 0


def test_url_scores_come_from_exact_counts(pages):
    """Scores equal those of plain dictionaries, with more distinct sequences than 65,536."""
    rnd = random.Random(3)
    word = lambda letters: "".join(rnd.choices(letters, k=40))
    urls = [f"http://{host}/{word(letters)}" for _ in range(1500) for host, letters in (
        ("good.org", "abcdefghijklmnopqrst"), ("bad.com", "ghijklmnopqrstuvwxyz"))]
    asked = [f"http://other.net/{word('abcdefghijklmnopqrstuvwxyz')}" for _ in range(50)]
    got = {r.page_id: r.score for r in url_filter.judge_urls(
        pages([(i, u, None) for i, u in enumerate(asked + urls)]), {"good.org/": "allow", "bad.com/": "block"}).collect()}

    def parts(url):
        text = "\1\1\1\1" + url + "\n"
        return [[text[i - n:i + 1] for n in range(5)] for i in range(4, len(text))]

    learned = [u for u in urls if zlib.crc32(u.encode()) % 4 != 2]
    sides = []
    for host in ("good.org", "bad.com"):
        ends = [e for u in learned if host in u for p in parts(u) for e in p]
        sides.append((Counter(ends), Counter((len(e), e[:-1]) for e in ends)))
    assert len({e for ends, _ in sides for e in ends if len(e) == 5}) > 65_536

    def log_chance(part, ends, contexts):
        chance = 1 / 256
        for e in part:
            chance = (ends[e] + 2 * chance) / (contexts[len(e), e[:-1]] + 2)
        return math.log(chance)

    for i, url in enumerate(asked):
        gains = [log_chance(p, *sides[0]) - log_chance(p, *sides[1]) for p in parts(url)]
        assert got[i] == pytest.approx(sum(gains) / len(gains), abs=1e-9)
