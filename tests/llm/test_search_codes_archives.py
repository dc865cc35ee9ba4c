"""Ranked search, vector codes and web archives on small made-up rows, each against a plain Python version."""

from __future__ import annotations

import gzip
import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reportkit.llm import ranked_search, vector_codes, web_archive

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


# --- ranked search ---------------------------------------------------------------------


def terms_of(text):
    return TERM.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))


def ranked(items, docs, top=10):
    """Every document scored for every item."""
    held = [(i, Counter(terms_of(t))) for i, t, *_ in docs]
    held = [(i, t) for i, t in held if t]
    n, total = len(held), sum(t.total() for _, t in held)
    df = Counter(term for _, t in held for term in t)
    out = []
    for item, text, *_ in items:
        scores = []
        for i, own in held:
            m = 10 + 90 * own.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * own[t] // (1000 * own[t] + 8 * m))
                        for t in set(terms_of(text)))
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:top], 1)]
    return out


def by_item(rows):
    return sorted(map(tuple, rows), key=lambda r: (r[0] is None, r[0] or 0, r[1]))


@pytest.fixture(scope="module")
def corpus():
    # Made up for the test: words of very different frequency, many equal texts, null and empty ones, a long one.
    pick = random.Random(5)
    words = [f"w{int(pick.paretovariate(0.6))}" for _ in range(4000)]
    docs = [(i, " ".join(pick.choices(words, k=pick.randint(1, 60))), None) for i in range(300)]
    docs += [(i, "Same words, W1 w7 é漢 again", "x") for i in range(400, 440)]
    docs += [(500, None, None), (501, "", "a"), (502, " ,.; ", "a"), (503, "w2 w3 " * 20000, "a"), (None, "w5 w9 w11", "b"), (7, docs[7][1], None)]
    items = [(i, " ".join(pick.choices(words, k=pick.randint(1, 25)))) for i in range(25)]
    return [*items, (30, None), (31, ""), (32, "unheard-of"), (33, "É漢 é漢 same"), (34, docs[3][1]), (None, "w1")], docs


@pytest.mark.parametrize("bucket_rows", [16, 4096])
@pytest.mark.parametrize("block_items", [7, 1000])
def test_search_equals_scoring_everything(spark, corpus, monkeypatch, bucket_rows, block_items):
    monkeypatch.setattr(ranked_search, "BUCKET_ROWS", bucket_rows)
    items, docs = corpus
    found = ranked_search.search_documents(
        spark.createDataFrame(items, "item_id long, text string"),
        spark.createDataFrame(docs, "doc_id long, text string, score string"), block_items=block_items)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert by_item(found.collect()) == by_item(ranked(items, docs))


def test_search_of_empty_tables(spark, corpus):
    items, docs = (spark.createDataFrame(rows, schema) for rows, schema in zip(corpus, ("item_id long, text string", "doc_id long, text string, extra string")))
    assert ranked_search.search_documents(items.limit(0), docs).count() == 0
    assert ranked_search.search_documents(items, docs.limit(0)).count() == 0


def test_search_bounds_leave_documents_out(corpus):
    items, docs = corpus
    queries = ranked_search.query_block([t for _, t in items])
    weight = np.full(len(queries.terms), 100, np.int64)
    bucket = ranked_search.Bucket(np.array([10.0, 5.0]), np.array([0, 2]), np.array([0, 1]), np.array([1, 1]))
    assert ranked_search._scores(bucket, np.array([0]), weight, 1000)[0].size == 0


# --- vector codes ------------------------------------------------------------------------


def coded(rows, entries, rounds, parts=4):
    """Lloyd's rounds that compare every part with every entry."""
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v], label) for i, v, label in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    first = sorted({i: n for n, (i, *_) in reversed(list(enumerate(kept)))}.items())[:entries]
    books = [[cut[n][p] for _, n in first] for p in range(parts)]

    def best(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            own = [best(c[p], books[p])[1] for c in cut]
            for e in set(own):
                mine = [c[p] for c, o in zip(cut, own) if o == e]
                books[p][e] = [sum(x) // len(mine) for x in zip(*mine)]
    final = [[best(c[p], books[p]) for p in range(parts)] for c in cut]
    return [(i, label, [e for _, e in f], sum(d for d, _ in f)) for (i, _, label), f in zip(kept, final)], books


def test_codes_equal_complete_rounds(spark):
    # Made up for the test: clusters, exact copies, halves that tie, and vectors that can't be coded.
    pick = random.Random(3)
    centres = [[pick.uniform(-1, 1) for _ in range(8)] for _ in range(9)]
    rows = [(i, [c + pick.choice([0, 0.25, pick.gauss(0, 0.1)]) for c in centres[i % 9]], i % 3 or None) for i in range(700)]
    rows += [(i, [0.5] * 8, 1) for i in range(800, 900)]
    rows += [(900, None, 1), (901, [0.1] * 7 + [None], 1), (902, [0.1] * 7 + [math.nan], 2), (903, [math.inf] + [0.1] * 7, 2), (904, [3000.0] * 8, 2),
             (3, rows[3][1], 0), (905, [], 1)]
    pick.shuffle(rows)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("own", F.lit("x"))
    got, books = vector_codes.code_vectors(df, entries=24, rounds=4)
    want, want_books = coded(rows, 24, 4)
    assert books.tolist() == want_books
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
    text = ",".join(str(x) for book in want_books for entry in book for x in entry)
    assert vector_codes.codebooks_digest(books) == hashlib.sha256(text.encode()).hexdigest()
    hexes = got.select(vector_codes.hex_code("codes").alias("code"), "codes").first()
    assert bytes.fromhex(hexes.code) == bytes(hexes.codes)


def test_codes_of_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    for rows in ([], [(1, None, 1)]):
        got, books = vector_codes.code_vectors(spark.createDataFrame(rows, schema))
        assert got.count() == 0 and books.size == 0
    # The length that most vectors have counts; rows without an id start entries last.
    rows = [(None, [9.0] * 4, None), (5, [1.0] * 4, None), (4, [2.0] * 4, 1), (1, [1.0] * 8, 1), (2, [1.0] * 6, 1)]
    got, books = vector_codes.code_vectors(spark.createDataFrame(rows, schema))
    assert {(r.vec_id, *r.codes, r.error) for r in got.collect()} == {(4, 0, 0, 0, 0, 0), (5, 1, 1, 1, 1, 0), (None, 2, 2, 2, 2, 0)}


def test_distances_of_large_components():
    points, entries = np.array([[1 << 27, -(1 << 27)]]), np.array([[-(1 << 27), 1 << 27], [0, 1]])
    assert vector_codes._distances(points, entries).tolist() == [[2 * (1 << 28) ** 2, (1 << 54) + ((1 << 27) + 1) ** 2]]


# --- web archives --------------------------------------------------------------------------

LONG = "".join(f"<p>{i} é漢</p>\r\n\r\nWARC/1.1\r\n" for i in range(3000))
# Made up for the test: copies, short texts, blanks, a text longer than many chunks, odd addresses and keys.
PAGES = [(1, "http://a/ b\r\nX: y", "x" * 100), (2, None, "x" * 100), (3, "http://c", "x" * 99), (4, "http://d", "x" * 99), (5, "http://e", None),
         (6, "", ""), (9, "http://é", LONG), (8, "http://h", LONG), (7, "http://g", LONG + "."), (None, "http://n", "x" * 100), (1, "http://z", LONG),
         (None, None, None)]


def test_archives_round_trip(spark, tmp_path):
    df = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("digest", F.lit(1)).coalesce(2)
    files = web_archive.write_archives(df, folder=str(tmp_path / "archives"), chunk_bytes=1000, file_bytes=2000)
    assert files.agg(F.sum("records")).first()[0] == len(PAGES) and files.count() > 2
    first = {}
    for i, _, html in PAGES:
        if len((html or "").encode()) >= 100 and i is not None:
            first[html] = min(i, first.get(html, i))
    want = []
    for i, _, html in PAGES:
        body, ref = (html or "").encode(), first.get(html)
        ref = None if ref == i else ref
        want.append((None if i is None else str(i), len(body), hashlib.sha256(body).hexdigest(), "revisit" if ref else "response", ref and str(ref)))
    got = web_archive.archived_records(files).select("key", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
    # The chunks of each response join to its whole payload.
    chunks = web_archive.read_archives(files, chunk_bytes=700).where("record_type = 'response'").collect()
    assert max(len(c.data) for c in chunks) == 700
    held = {}
    for c in sorted(chunks, key=lambda c: c.chunk):
        held.setdefault((c.key, c.uri), []).append(c)
    payloads = {key: b"".join(c.data for c in own) for key, own in held.items()}
    assert payloads["1", "http://z"].decode() == LONG and payloads[None, None] == b""
    assert payloads["7", "http://g"].decode() == LONG + "."
    for own in held.values():
        sizes = [c.payload_bytes for c in own]
        assert [c.last for c in own] == [False] * (len(own) - 1) + [True] and sizes == sorted(sizes)


def test_archives_are_plain_warc(spark, tmp_path):
    df = spark.createDataFrame([(1, "http://a", "hällo")], "page_id long, url string, html string")
    name = web_archive.write_archives(df, folder=str(tmp_path / "archives"), captured=F.lit("2024-05-06 07:08:09").cast("timestamp")).first().file
    head, http, rest = gzip.open(name).read().decode().split("\r\n\r\n", 2)
    assert head.startswith("WARC/1.1\r\nWARC-Type: response\r\n") and "WARC-Date: 2024-05-06T07:08:09Z" in head
    assert f"Content-Length: {len(http.encode()) + 4 + 6}" in head and rest == "hällo\r\n\r\n"


def test_damaged_archive_stops(spark, tmp_path):
    df = spark.createDataFrame([(1, "http://a", "hello")], "page_id long, url string, html string")
    name = web_archive.write_archives(df, folder=str(tmp_path / "archives")).first().file
    # Made up for the test: a payload that was changed after it was archived.
    damaged = tmp_path / "damaged.warc.gz"
    damaged.write_bytes(gzip.compress(gzip.open(name).read().replace(b"hello", b"jello")))
    with pytest.raises(Exception, match="damaged payload of record 1"):
        web_archive.archived_records(spark.createDataFrame([(str(damaged),)], "file string")).collect()


def test_archive_of_an_empty_table(spark):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    assert web_archive.archived_records(web_archive.write_archives(df)).count() == 0
