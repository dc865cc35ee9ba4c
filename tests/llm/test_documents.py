"""Document operators on small made-up rows, each against a plain Python version of its result."""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct

import pytest

from reportkit.llm import bpe, exact_copies, fingerprints, languages, licenses, mixing, near_copies, repeated_lines

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
BASE = " ".join(f"word{i}" for i in range(60))
# Made up for the test: copies, near copies, blanks, a long text, a repeated row, null in every column.
TEXTS = [
    (1, BASE, "en", "b"), (2, BASE, "en", "b"), (3, BASE.replace("word30", "other"), "en", "a"), (4, None, None, None),
    (5, "", "de", "a"), (6, " \t\n ", "fr", "a"), (7, "One Two", "en", "c"), (8, "one two", "en", "c"),
    (9, "Released under the MIT License.\nApache License and MIT license", "en", "d"), (10, "é ß 漢字 <|endoftext|>  x\n" * 3, "de", None),
    (11, "the quick brown fox runs\n" * 4 + BASE, "en", "a"), (12, "x " * 30000, "es", "b"), (12, "x " * 30000, "es", "b"),
]
SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(TEXTS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def low(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def test_mix_meets_targets(docs, empty):
    rows = mixing.mix_sources(docs)[0].collect()
    assert len(rows) == len(TEXTS)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == int(own[0].target)
        assert own[0].source_size == sum(r.size for r in own) and own[0].target <= 3 * own[0].source_size
    assert all(r.taken <= 3 * r.size for r in rows)
    assert mixing.mix_sources(empty)[0].count() == 0


def test_exact_copies(docs, empty):
    groups = {}
    for i, text, *_ in TEXTS:
        groups.setdefault(low(text), []).append(i)
    want = sorted((i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g)
    assert sorted(map(tuple, exact_copies.copy_groups(docs).collect())) == want
    assert exact_copies.copy_groups(empty).count() == 0


def test_near_copies(docs, empty):
    found = {r.doc_id: r for r in near_copies.near_groups(docs, percent=80).collect()}
    assert [found[i].component_id for i in (1, 2, 3, 7, 8)] == [1, 1, 1, 7, 7]
    assert [found[i].n_shingles for i in (1, 4, 5, 6, 7, 12)] == [56, 0, 0, 0, 1, 1]
    assert all(found[i].kept for i in (4, 5, 6, 9, 10))
    assert near_copies.near_groups(empty).count() == 0


@pytest.mark.parametrize(("percent", "short", "long"), [(80, 8, 9), (50, 6, 8)])
def test_near_copies_of_short_texts(spark, percent, short, long):
    # Made up for the test: texts at exactly the likeness asked for, one the beginning of the other.
    rows = [(2 * i + n, " ".join(f"w{i}x{k}" for k in range((short, long)[n]))) for i in range(60) for n in (0, 1)]
    found = near_copies.near_groups(spark.createDataFrame(rows, "doc_id long, text string"), percent=percent).collect()
    assert all(r.component_id == r.doc_id // 2 * 2 for r in found)


def test_repeated_lines(docs, empty):
    seen, want = [], []
    for i, text, *_ in TEXTS[:-1]:
        kept = []
        for line in (text or "").split("\n"):
            words = frozenset(SPACE.findall(low(line)))
            if not (words and any(5 * len(words & s) >= 4 * len(words | s) for s in seen)):
                kept.append(line)
            seen.append(words)
        want.append((i, None if text is None else "\n".join(kept)))
    got = repeated_lines.drop_repeated_lines(docs)
    assert got.columns == docs.columns
    assert sorted({(r.doc_id, r.text) for r in got.collect()}) == want
    assert repeated_lines.drop_repeated_lines(empty).count() == 0


def test_short_repeated_lines(spark):
    # Made up for the test: copies of short lines, and four words that stand in a line of five.
    rows = spark.createDataFrame([(1, "All rights reserved.\n\nMenu\na b c d e"), (2, "all rights  reserved.\n\nmenu\na b c d\na b c"),
                                  (3, "rights reserved.\na b c\na b")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in repeated_lines.drop_repeated_lines(rows).collect()}
    assert got == {1: rows.first().text, 2: "\na b c", 3: "rights reserved.\na b"}


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_repeated_lines_of_many_lengths(spark, percent):
    # Made up for the test: families of lines, each line with other words changed, left out or added.
    made = random.Random(percent)
    lines = []
    for family in range(12):
        base = [f"f{family}w{i}" for i in range(made.randint(2, 60))]
        for copy in range(25):
            kept = [w for w in base if made.random() > 0.12] + [f"c{family}x{copy}y{i}" for i in range(made.randint(0, len(base) // 6))]
            lines.append(" ".join([*kept, "common"]))
    made.shuffle(lines)
    sets = [frozenset(line.split()) for line in lines]
    want = {i for i, s in enumerate(sets) if not any(100 * len(s & t) >= percent * len(s | t) for t in sets[:i])}
    found = repeated_lines.first_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"), percent=percent)
    assert {r.id for r in found.collect()} == want


def test_lines_of_other_lengths_never_meet(spark):
    rows = spark.createDataFrame([(1, (1, 0, 10, 10, 0, 0)), (1, (2, 0, 11, 11, 0, 0)), (1, (2, 0, 12, 12, 0, 0)), (1, (3, 0, 40, 40, 0, 0))],
                                 "word int, line struct<id:long,at:int,n:int,left:int,low:long,high:long>")
    pairs = repeated_lines._sharing(rows, 80)
    # Two lines stand in one place of rows with the same id: neither repeats the other.
    assert sorted((r.x.n, r.y.n) for r in pairs.collect()) == [(11, 10), (12, 10)]
    # The length is a key of the join, not only a condition on all pairs that share a word.
    assert re.search(r"Join \[word#\d+, length#\d+\]", pairs._jdf.queryExecution().sparkPlan().toString())


def test_licenses(docs, empty):
    found = {r.doc_id: r for r in licenses.scan_licenses(docs)[0].collect()}
    hit = found[9]
    assert (hit.n_words, hit.n_base, hit.first_word, hit.last_word, hit.base_labels) == (10, 3, 3, 8, "apache,mit")
    assert "mit-release" in hit.labels and hit.score == 1.0
    assert (found[4].n_words, found[4].first_word, found[4].labels, found[4].score) == (0, None, "", 0.0)
    assert licenses.scan_licenses(empty)[0].count() == 0


def test_repeated_words_are_no_notice(spark):
    # Made up for the test: a few words of a notice again and again.
    rows = spark.createDataFrame([(1, "4 0 " * 6), (2, "MIT license " * 5)], "doc_id long, text string")
    assert {r.doc_id: (r.labels, r.n_base) for r in licenses.scan_licenses(rows)[0].collect()} == {1: ("", 0), 2: ("mit", 5)}


def test_common_license_notices(spark):
    # Made up for the test: each standard notice between other words, as it stands at the top of a file.
    names = [n for n in licenses.NOTICES if n.endswith(("-header", "-grant")) or n.startswith(("cc-by", "unlicense"))]
    rows = [(i, f"Some file. {licenses.NOTICES[n]} And more.") for i, n in enumerate(names)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))[0].collect()
    assert {names[r.doc_id]: [v for v in r.labels.split(",") if "-" in v or v == "unlicense"] for r in found} == {n: [n] for n in names}


def test_encoding_equals_the_tokenizers_library(docs, empty):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    got = {r.doc_id: tuple(r)[1:] for r in bpe.encode_and_decode(docs, file).collect()}
    for i, text, *_ in TEXTS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert got[i] == (len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
    assert bpe.encode_and_decode(empty, file).count() == 0


def test_encoding_of_very_long_white_space():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    text = "a" + " " * 1_200_000 + "b"
    encoder = bpe.load_encoder(definition)
    ids = encoder.encode(text)
    assert ids == Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids and encoder.decode(ids) == text


def test_likeness_of_long_equal_words():
    import pyarrow as pa

    long, edited = (fingerprints.fingerprints(pa.array([t])) for t in ("same " * 200_000, "same " * 199_000 + "other"))
    assert fingerprints.likeness(long, edited)[0] > 0.99


def test_fingerprints(docs, empty):
    import pyarrow as pa

    one, two, both, turned = (fingerprints.fingerprints(pa.array([t])) for t in ("a b c", "d e", "a b c\nd e", "d e\na b c"))
    assert all((x == y).all() for x, y in zip(fingerprints.combined(one, two), both))
    assert all((x == y).all() for x, y in zip(fingerprints.reduced(both, two), one))
    assert all((x == y).all() for x, y in zip(both, turned))
    rows = {r.doc_id: r for r in fingerprints.edit_likeness(docs).collect()}
    assert rows[1].fingerprint == rows[2].fingerprint != rows[3].fingerprint
    cut = len(BASE) // 4
    assert rows[2].edited_sha256 == hashlib.sha256((BASE[:-cut] + TEXTS[2][1][:cut]).encode()).hexdigest()
    assert rows[12].n_chars == 60000 and rows[1].near_next == 1.0
    assert fingerprints.edit_likeness(empty).count() == 0


def test_languages_on_held_out_documents(spark, sf0001, empty):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = languages.identify_languages(docs).where("held_out").join(docs, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows) > 0
    odd = spark.createDataFrame([(1, None, "en", "a"), (2, "12 !?", "en", "a"), (3, "", None, None)], SCHEMA)
    assert {r.lang_pred for r in languages.identify_languages(odd).collect()} == {"und"}
    assert languages.identify_languages(empty).count() == 0
