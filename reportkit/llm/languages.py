"""Language of texts, word by word, with a conditional random field.

Each word has features of its own -- the word, its first and last bytes and the
three-byte pieces inside -- and the chain learns how rarely the language changes
from one word to the next.  Forward-backward gives every word's language
probabilities, so a text may switch languages; the text's language is the one
with the highest mean.

Labelled texts have one language each.  For training, short spans of them are
strung together, so that languages change within a sequence.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportkit.llm import crf
from reportkit.llm import texthash as th
from reportkit.llm.tables import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNKNOWN = "und"
TABLE = 1 << 16
# Learning goes in steps of about BATCH_BYTES of text; the first ones are repeated, half as often each time.
BATCH_BYTES, FIRST_ROUNDS = 1 << 17, 16
PARTS = 64
LEVELS = 10_000
LETTERS = th.byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def word_features(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> crf.Features:
    """The word itself, its first and last 1 to 4 bytes, and its three-byte pieces."""
    order, hashed = np.arange(len(start)), th.range_hasher(data)
    hashes, owners = [hashed(start, end)], [order]
    for n in range(1, 5):
        long = np.flatnonzero(end - start >= n)
        for kind, at in ((n, start[long]), (16 + n, end[long] - n)):
            hashes.append(hashed(at, at + n) + np.uint64(kind))
            owners.append(long)
    pieces = np.maximum(end - start - 2, 0)
    owner = np.repeat(order, pieces)
    at = start[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    hashes.append(hashed(at, at + 3) + np.uint64(32))
    owners.append(owner)
    owner = np.concatenate(owners)
    index = (th.mix(np.concatenate(hashes)) % np.uint64(TABLE)).astype(np.int64)[np.argsort(owner, kind="stable")]
    return crf.Features(index, np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(start)))]))


def _strung(n: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """``n`` words as spans of 4 to 24 in random order; a new sequence begins about every eighth span."""
    cuts = np.cumsum(rng.integers(4, 25, n // 4 + 1))
    cuts = np.concatenate([[0], cuts[cuts < n], [n]])
    spans = rng.permutation(len(cuts) - 1)
    order = np.concatenate([np.arange(cuts[s], cuts[s + 1]) for s in spans])
    first = np.zeros(len(order), bool)
    first[(np.cumsum(np.diff(cuts)[spans]) - np.diff(cuts)[spans])[::8]] = True
    return order, first


def train(texts: list[str], languages: list[str], seed: int = 5) -> tuple[crf.Model, list[str]]:
    """A model and its languages, from texts in one language each."""
    names = sorted(set(languages))
    label_of_text = np.array([names.index(v) for v in languages], np.int64)
    rng = np.random.default_rng(seed)
    starts, ends, labels, data, base = [], [], [], [], 0
    for part in th.slices(pa.array(texts, pa.large_string())):
        found = th.words(part, LETTERS)
        starts.append(found.start + base)
        ends.append(found.end + base)
        labels.append(label_of_text[part.first + found.row])
        data.append(part.data)
        base += len(part.data)
    start, end, label = (np.concatenate(v) if v else np.empty(0, np.int64) for v in (starts, ends, labels))
    if not len(start):
        return crf.Model(np.zeros((TABLE, 1), np.float32), np.zeros((1, 1)), np.zeros(1)), names[:1] or [UNKNOWN]
    order, first = _strung(len(start), rng)
    features = word_features(np.concatenate(data), start, end)
    sizes = np.diff(features.offset)[order]
    begin = np.repeat(features.offset[order] - (np.cumsum(sizes) - sizes), sizes)
    shuffled = crf.Features(features.index[begin + np.arange(sizes.sum())], np.concatenate([[0], np.cumsum(sizes)]))
    return crf.fit(shuffled, label[order], first, TABLE, len(names)), names


def _distinct_features(part: th.Slice, found: th.Words) -> tuple[crf.Features, np.ndarray]:
    """Features of the distinct words of a slice, and which of them each word is."""
    hashes = th.range_hashes(part.data, found.start, found.end)
    _, sample, word = np.unique(hashes, return_index=True, return_inverse=True)
    order = np.argsort(sample)  # hashing wants ascending positions
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    at = sample[order]
    return word_features(part.data, found.start[at], found.end[at]), place[word]


def word_languages(part: th.Slice, model: crf.Model) -> tuple[th.Words, np.ndarray]:
    """The words of a slice of texts and the probability of each language for each word."""
    found = th.words(part, LETTERS)
    features, word = _distinct_features(part, found)
    scores = model.scores(features)[word]
    return found, crf.posteriors(model, scores, np.diff(found.row, prepend=-1) > 0)


def predict(texts: pa.Array, model: crf.Model, names: list[str], slice_bytes: int = th.SLICE_BYTES) -> tuple[list[str], np.ndarray]:
    """Language and mean probability of each text; ``und`` and 0 without a letter.

    Whole texts are worked through about ``slice_bytes`` at a time; less takes less memory.
    """
    best, score = np.full(len(texts), -1), np.zeros(len(texts))
    for part in th.slices(texts, slice_bytes):
        found, chance = word_languages(part, model)
        count = np.diff(found.first)
        means = np.stack([np.bincount(found.row, chance[:, k], part.rows) for k in range(len(names))], 1) / np.maximum(count, 1)[:, None]
        rows = slice(part.first, part.first + part.rows)
        best[rows] = np.where(count > 0, means.argmax(1), -1)
        score[rows] = np.where(count > 0, means.max(1), 0.0)
        # Bytes beyond ASCII may be signs only.
        ascii_letters = np.add.reduceat(np.append(LETTERS[part.data] & (part.data < 0x80), False), part.bounds[:-1]) * (np.diff(part.bounds) > 0)
        for row in np.flatnonzero((count > 0) & (ascii_letters == 0)):
            text = part.data[part.bounds[row]:part.bounds[row + 1]].tobytes().decode()
            if not any(map(str.isalpha, text)):
                best[part.first + row], score[part.first + row] = -1, 0.0
    return [names[b] if b >= 0 else UNKNOWN for b in best], score.clip(0, 1)


def _spans(labelled: DataFrame, id_col: str, text_col: str, lang_col: str, per_language: int,
           span_chars: int) -> tuple[list[str], list[str]]:
    """Spans of about ``per_language`` texts of each language, and their languages."""
    labelled = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")) \
        .where("text is not null and lang is not null")
    counts = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / float(1 << 40)
    place = F.pmod(F.xxhash64("id", F.lit(1)), F.greatest(F.length("text") - span_chars, F.lit(1))).cast("int") + 1
    # One row per language, as many as the model has labels.
    rows = labelled.join(F.broadcast(counts), "lang").where(chance * F.col("n") < per_language) \
        .select("id", "lang", F.substring("text", place, F.lit(span_chars)).alias("text")).collect()
    rows.sort(key=lambda r: (str(r.id), r.lang, r.text))
    return [r.text for r in rows], [r.lang for r in rows]


def language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                   per_language: int = 300, span_chars: int = 400) -> tuple[crf.Model, list[str]]:
    """Train on about ``per_language`` texts of each language, chosen by a hash of the id.

    From each chosen text comes one span of ``span_chars`` characters at a place
    that also depends on the hash.  Rows without text or language are left out.
    """
    return train(*_spans(labelled, id_col, text_col, lang_col, per_language, span_chars))


def _learned(names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A model of all texts of the task, in parts, each value times how often it was used, with those counts."""
        model, task = crf.untrained(TABLE, len(names)), TaskContext.get().partitionId()
        seen, rng = crf.squares(model), np.random.default_rng(task)
        uses, words, starts, rounds = np.zeros(TABLE), 0, 0, FIRST_ROUNDS
        for batch in batches:
            label = pc.index_in(batch["lang"], pa.array(names, batch["lang"].type)).to_numpy(zero_copy_only=False)
            for part in th.slices(batch["text"], BATCH_BYTES):
                found = th.words(part, LETTERS)
                if not len(found.start):
                    continue
                features, word = _distinct_features(part, found)
                order, first = _strung(len(word), rng)
                crf.improve(model, seen, features, word[order], label[part.first + found.row[order]], first, rounds)
                rounds = max(rounds // 2, 1)
                uses += np.bincount(features.index, np.bincount(word)[features.owner], TABLE)
                words += len(word)
                starts += int(first.sum())
        if not words:
            return
        chain = np.concatenate([np.vstack([model.transitions, np.zeros(len(names))]) * words, [model.start * starts]])
        chain = np.column_stack([chain, [words] * (len(names) + 1) + [starts]])
        parts = [chain, *np.split(np.column_stack([model.weights * uses[:, None], uses]), PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array([task] * len(parts), pa.int32()),
                                          pa.array([p.tobytes() for p in parts], pa.binary())], ["part", "task", "sums"])
    return learn


def _added(parts: pa.Table) -> pa.Table:
    """The sum of one part of the models of all tasks, always in the same order."""
    sums = sum(np.frombuffer(v, np.float64) for v in parts.sort_by("task")["sums"].to_pylist())
    return pa.table({"part": parts["part"][:1], "sums": pa.array([sums.tobytes()], pa.binary())})


def whole_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                lang_col: str = "lang") -> tuple[crf.Model, list[str]]:
    """Train on every word of all labelled texts.

    Rows are dealt by a hash, so that each task learns from all languages, and
    the models of the tasks are averaged; a weight counts as often as the task
    met its feature.  Rows without text or language are left out.
    """
    rows = labelled.select(F.xxhash64(id_col, text_col).alias("dealt"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")) \
        .where("text is not null and lang is not null")
    names = sorted(r.lang for r in rows.select("lang").distinct().collect())
    # In a fixed order, since each step starts from what the earlier ones learned.
    learned = rows.repartition("dealt").sortWithinPartitions("dealt", "lang").mapInArrow(_learned(names), "part int, task int, sums binary")
    sums = stored(learned.groupBy("part").applyInArrow(_added, "part int, sums binary")).collect() if names else []
    if not sums:
        return crf.untrained(TABLE, 1), names[:1] or [UNKNOWN]
    chain, *weights = [np.frombuffer(r.sums, np.float64).reshape(-1, len(names) + 1) for r in sorted(sums, key=lambda r: r.part)]
    chain, weights = (v[:, :-1] / np.maximum(v[:, -1:], 1) for v in (chain, np.concatenate(weights)))
    return crf.Model(weights.astype(np.float32), chain[:len(names)], chain[-1]), names


def score_limit(labelled: DataFrame, model: crf.Model, names: list[str], text_col: str = "text", lang_col: str = "lang",
                below: float = 0.001) -> float:
    """The score, in steps of 1 / ``LEVELS``, that at most a share ``below`` of all correctly recognized texts stays under.

    ``labelled`` are texts the model has not seen.  0 if there are none, or if
    the model knows fewer than two languages and so cannot tell.
    """
    if len(names) < 2:
        return 0.0
    found = labelled.select(F.col(lang_col).alias("lang"), language_of(F.col(text_col), model, names, BATCH_BYTES).alias("found"))
    level = F.floor(F.col("found.score") * LEVELS).cast("int").alias("level")
    # At most one row per level.
    counts = sorted(found.where("found.lang_pred = lang").groupBy(level).count().collect())
    under = np.cumsum([0] + [r["count"] for r in counts])
    return max((r.level / LEVELS for r, n in zip(counts, under) if n <= below * under[-1]), default=0.0)


def language_of(text: Column, model: crf.Model, names: list[str], slice_bytes: int = th.SLICE_BYTES) -> Column:
    """A struct column with the language ``lang_pred`` and its ``score`` from 0 to 1; see :func:`predict`."""
    def apply(texts: pa.Array) -> pa.Array:
        found, score = predict(texts, model, names, slice_bytes)
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(score)], ["lang_pred", "score"])

    return F.arrow_udf(apply, "struct<lang_pred:string,score:double>")(text.cast("string"))


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all documents, by a checksum of the id; never used for training.  A null id is held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(True))


def identify_languages(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       per_language: int = 300, span_chars: int = 400) -> DataFrame:
    """Learn from the labelled documents that are not held out, and predict all.

    ``per_language`` and ``span_chars`` bound what is learned from, see
    :func:`language_model`; predictions read whole texts.
    Returns a row per input row: id, ``held_out``, ``lang_pred`` and ``score``.
    Predictions see the text only.  Without any labelled text every text with a
    letter gets ``und``; an empty table gives no rows.
    """
    model, names = language_model(df.where(~held_out(id_col)), id_col, text_col, lang_col, per_language, span_chars)
    return df.select(F.col(id_col), held_out(id_col).alias("held_out"), language_of(F.col(text_col), model, names).alias("_found")) \
        .select(F.col(id_col), "held_out", "_found.lang_pred", "_found.score")
