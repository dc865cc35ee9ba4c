"""Stages that prepare a corpus, on small rows made up for the test."""

from __future__ import annotations

import glob
import os
import random
import struct

import pyarrow as pa

import corpus_pipeline
from reportkit.llm import languages, repeated_lines
from reportkit.session import shared_root

SCHEMA = "doc_id long, text string, lang string, source string"


def test_tokens_has_the_ids_of_every_row(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [(1, "one two three"), (1, "one two three"), (2, "é 漢字\n"), (None, "four"), (3, None)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in texts], SCHEMA)
    rows = corpus_pipeline.tokens(spark, docs, "").collect()
    want = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in texts]
    assert sorted((str(r.doc_id), list(struct.unpack(f"<{r.n_tokens}I", r.ids))) for r in rows) == sorted((str(i), ids) for i, ids in want)


def test_known_language_rejects_other_languages_and_junk(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang", "source")
    odd = spark.createDataFrame([
        (-1, "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.", None, None),
        (-2, "xqzv kjwpt bvnmq zzkrw qpfgh wxcvb jklqz mnbvq trplk vvgkx", None, None), (-3, "12 !?", None, None),
        (-4, "All human beings are born free and equal in dignity and rights.", None, None)], SCHEMA)
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs.unionByName(odd), "").select("doc_id").collect()}
    assert {i for i in kept if i < 0} == {-4}
    assert len(kept) - 1 >= 0.99 * docs.count()


def test_language_is_learned_from_every_word_of_all_texts(spark):
    # Words made up for the test from the same letters in both languages, so only the texts that hold a word tell its language.
    made = random.Random(1)
    words = {lang: ["".join(made.choices("abcdefghij", k=8)) for _ in range(2000)] for lang in ("aa", "bb")}
    texts = [(i, " ".join(words[lang][i * 400:(i + 1) * 400]), lang, None) for lang in words for i in range(5)]
    model, names = languages.whole_model(spark.createDataFrame([*texts, (10, None, "aa", None), (11, "some", None, None)], SCHEMA))
    assert names == ["aa", "bb"]
    for lang in words:
        found, _ = languages.predict(pa.array([" ".join(words[lang][i:i + 5]) for i in range(0, 2000, 5)]), model, names)
        assert found.count(lang) >= 0.97 * len(found)


def test_score_limit_counts_every_text(spark):
    texts = [(i, "uno dos tres" if i % 2 else "one two three", "es" if i % 2 else "en", None) for i in range(3000)]
    docs = spark.createDataFrame([*texts, (-1, "one two tres", "en", None)], SCHEMA)
    model, names = languages.whole_model(docs)
    scores = dict(zip(("clear", "mixed"), languages.predict(pa.array(["one two three", "one two tres"]), model, names)[1]))
    clear = min(scores["clear"], languages.predict(pa.array(["uno dos tres"]), model, names)[1][0])
    # One text in 3,001 is less than a thousandth; of 501 it is more.
    assert clear - 0.0002 <= languages.score_limit(docs, model, names) <= clear
    assert scores["mixed"] - 0.0002 <= languages.score_limit(docs.where("doc_id < 500"), model, names) <= scores["mixed"]


def test_known_language_keeps_texts_without_labels(spark):
    docs = spark.createDataFrame([(1, "some words", None, None), (2, "12 !?", None, None), (3, None, None, None)], SCHEMA)
    assert [r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()] == [1]


def test_rows_without_an_id_or_with_the_same_one(spark):
    same = " ".join(f"word{i}" for i in range(300))
    other = " ".join(f"other{i}" for i in range(300))
    third = " ".join(f"third{i}" for i in range(300))
    docs = spark.createDataFrame([(5, same, "en", "a"), (5, same, "en", "a"), (None, same, "en", "a"), (None, other, "en", "a"),
                                  (5, third, "en", "a"), (None, None, None, "a"), (None, None, None, "a")], SCHEMA)
    kept = corpus_pipeline.without_near_copies(spark, docs, "")
    assert sorted(map(str, kept.collect())) == sorted(map(str, [*docs.collect()[1:2], *docs.collect()[3:]]))
    # One source is taken exactly once, so every row with words is begun once.
    mix = corpus_pipeline.mixed(spark, docs, "").collect()
    assert sorted(map(str, mix)) == sorted(map(str, docs.collect()[:5]))


def test_columns_of_any_name_and_type(spark):
    # Made up for the test: names that the stages could use themselves, a dot in a name, and a map.
    schema = SCHEMA + ", _row int, row int, doc int, times int, `a.b` string, tags map<string,int>"
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in ("one", "two")]
    docs = spark.createDataFrame([(i, t, "en", "a", 7, 8, 9, 10, "x", {"k": i}) for i, t in enumerate(texts)], schema)
    for stage in (corpus_pipeline.without_repeated_lines, corpus_pipeline.without_near_copies, corpus_pipeline.mixed):
        for rows in (docs, docs.limit(0)):
            kept = stage(spark, rows, "")
            assert kept.columns == docs.columns
            assert sorted(map(str, kept.collect())) == sorted(map(str, rows.collect()))


def test_repeated_lines_leave_no_large_tables_behind(spark):
    docs = spark.createDataFrame([(i, f"one two three four five six seven w{i}\nalone{i} b{i} c{i}", "en", "a") for i in range(50)], SCHEMA)
    folders = f"{shared_root(spark)}/reportkit/stored/*".removeprefix("file:")
    before = set(glob.glob(folders))
    assert repeated_lines.drop_repeated_lines(docs).count() == 50
    # The lines that stay, and the words that were split into parts.
    assert len(set(glob.glob(folders)) - before) == 2
