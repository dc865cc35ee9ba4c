"""Encode texts with a byte-level BPE vocabulary, encoding shared passages once.

Texts are cut where a hash of the last two words says so, so the same passage
is cut into the same chunks in whatever document it stands.  A chunk that
occurs more than once is encoded by one owner and its ids are handed to the
other places; everything else is encoded where it stands.

Cuts lie between a word and the white space after it.  A byte-level vocabulary
splits there too, so the ids of neighbouring chunks can be put side by side --
unless the word ends in a character that Unicode counts as white space.  Such a
join is repaired: both sides are encoded again as one, until a join agrees.
"""

from __future__ import annotations

import hashlib
import json
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reportkit.llm import texthash as th

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: How byte-level vocabularies split a text before merging.
WORD_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_WORDS = 64
ROWS = 256


@dataclass
class Encoder:
    """A fast encoder, and the definition's own library for the few texts that are beyond it."""

    fast: tiktoken.Encoding
    definition: str

    def encode(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:  # the fast word split gives up on runs of about a million spaces
            tokenizer = Tokenizer.from_str(self.definition)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return tokenizer.encode(text, add_special_tokens=False).ids

    def decode(self, ids: list[int]) -> str:
        return self.fast.decode(ids)


def load_encoder(definition: str) -> Encoder:
    """An encoder for the definition text of a byte-level BPE tokenizer; a worker process keeps it.

    The ids equal those of the definition's own library: its merges are listed
    in the order of their ids, which is what the faster library goes by.
    """
    kept = tiktoken.__dict__.setdefault("_kept_by_definition", {})
    key = hashlib.sha256(definition.encode()).digest()
    if key not in kept:
        given = json.loads(definition)
        added = {t["content"]: t["id"] for t in given["added_tokens"]}
        vocabulary = given["model"]["vocab"]
        merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in given["model"]["merges"]]
        if merged != sorted(merged) or given["pre_tokenizer"].get("add_prefix_space"):
            raise ValueError("Not a byte-level BPE vocabulary with ids in merge order and no added first space")
        # Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in added}
        kept[key] = Encoder(
            tiktoken.Encoding("byte_level", pat_str=WORD_SPLIT, mergeable_ranks=ranks, special_tokens=added), definition)
    return kept[key]


def _encoded(encoder, texts: list[str]) -> list[bytes]:
    return [np.array(encoder.encode(t), "<u4").tobytes() for t in texts]


def _key(text: Column) -> Column:
    """A text's key: the first half of its SHA-256."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def _packed(texts: pa.Array) -> pa.Array:
    """Each text compressed, after its length; texts make up most of what is shuffled."""
    codec = pa.Codec("zstd", 1)
    raw = [t.encode() for t in texts.to_pylist()]
    return pa.array([len(r).to_bytes(8, "little") + codec.compress(r, asbytes=True) for r in raw], pa.binary())


def _unpacked(texts: pa.Array) -> pa.Array:
    codec = pa.Codec("zstd")
    raw = [codec.decompress(t[8:], int.from_bytes(t[:8], "little"), asbytes=True) for t in texts.to_pylist()]
    return pa.array(raw, pa.large_binary()).cast(pa.large_string())


def chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per text: its row, the byte offsets of its cuts (0 and its length included), and two hashes of each chunk."""
    for part in th.slices(texts):
        found = th.words(part)
        pairs = th.rolling(th.range_hashes(part.data, found.start, found.end, exact=True), 2)
        cut = found.end[1:][(pairs % np.uint64(CHUNK_WORDS) == 0) & (found.row[1:] == found.row[:-1])] if len(pairs) else found.end[:0]
        edges = np.unique(np.concatenate([part.bounds, cut]))
        first, second = (th.range_hashes(part.data, edges[:-1], edges[1:], exact) for exact in (True, False))
        at = np.searchsorted(edges, part.bounds)
        for row in range(part.rows):
            a, b = at[row], at[row + 1]
            yield part.first + row, edges[a:b + 1] - edges[a], first[a:b].view(np.int64), second[a:b].view(np.int64)


def _references(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each chunk of each text."""
    for whole in batches:
        for start in range(0, len(whole), ROWS):
            batch = whole.slice(start, ROWS)
            rows, places, one, two = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for row, edges, first, second in chunks(_unpacked(batch["packed"])):
                rows.append(np.full(len(first), row))
                places.append(np.arange(len(first)))
                one.append(first)
                two.append(second)
            keys = batch["text_key"].take(pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_arrays([keys, *[pa.array(np.concatenate(v)) for v in (places, one, two)]],
                                             ["text_key", "place", "one", "two"])


def _owned(definition: Callable[[], str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ids of the chunks that each text owns."""
        encoder = load_encoder(definition())
        for whole in batches:
            for start in range(0, len(whole), ROWS):
                batch = whole.slice(start, ROWS)
                places = batch["places"].to_pylist()
                raw, one, two = [], [], []
                texts = _unpacked(batch["packed"])
                for row, edges, first, second in chunks(texts):
                    text = texts[row].as_py().encode()
                    for place in places[row]:
                        raw.append(text[edges[place]:edges[place + 1]].decode())
                        one.append(first[place])
                        two.append(second[place])
                ids = _encoded(encoder, raw)
                yield pa.RecordBatch.from_arrays([pa.array(one, pa.int64()), pa.array(two, pa.int64()), pa.array(ids, pa.binary())],
                                                 ["one", "two", "ids"])
    return encode


def assemble(texts: list[str], cuts: list[np.ndarray], given: list[dict[int, bytes]], encoder) -> list[bytes]:
    """The ids of whole texts, as little-endian 32-bit integers, from given chunk ids and fresh encodings."""
    parts: list[list[bytes | int]] = []
    fresh: list[str] = []
    for text, edges, known in zip(texts, cuts, given):
        raw, own, open_from = text.encode(), [], None
        # A join after a word that ends in white space does not agree with the whole text's ids.
        agrees = [True] + [not raw[max(0, e - 4):e].decode(errors="ignore")[-1:].isspace() for e in edges[1:-1]] + [True]
        for place in range(len(edges) - 1):
            if place in known and agrees[place] and agrees[place + 1] and known[place] is not None:
                if open_from is not None:
                    own.append(len(fresh))
                    fresh.append(raw[open_from:edges[place]].decode())
                    open_from = None
                own.append(known[place])
            elif open_from is None:
                open_from = edges[place]
        if open_from is not None:
            own.append(len(fresh))
            fresh.append(raw[open_from:].decode())
        parts.append(own)
    encoded = _encoded(encoder, fresh)
    return [b"".join(encoded[p] if isinstance(p, int) else p for p in own) for own in parts]


def encode_texts(df: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """The ids of every distinct text: ``text_key`` (16 bytes of the text's SHA-256) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, equal to encoding the
    whole text at once without added special tokens.  Null counts as empty and
    has no ids; an empty table gives no rows.
    """
    definition = _shared_definition(df, tokenizer_file)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(definition())
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                yield pa.RecordBatch.from_arrays([part["text_key"], pa.array(_ids(part, encoder), pa.binary())], ["text_key", "ids"])

    return _with_shared_ids(df, definition, text_col).mapInArrow(whole, "text_key binary, ids binary")


def _ids(part: pa.RecordBatch, encoder) -> list[bytes]:
    texts = _unpacked(part["packed"])
    given = [{g["place"]: g["ids"] for g in known or ()} for known in part["given"].to_pylist()]
    return assemble(texts.to_pylist(), [edges for _, edges, _, _ in chunks(texts)], given, encoder)


def _shared_definition(df: DataFrame, tokenizer_file: str) -> Callable[[], str]:
    """The tokenizer file's text, read once and sent to every executor."""
    with open(tokenizer_file, encoding="utf-8") as file:
        sent = df.sparkSession.sparkContext.broadcast(file.read())
    return lambda: sent.value


def _with_shared_ids(df: DataFrame, definition: Callable[[], str], text_col: str) -> DataFrame:
    """Distinct texts (``text_key``, ``packed``) with ``given``: the ids of chunks that stand elsewhere too."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    pack = F.arrow_udf(_packed, "binary")
    # The filter, true for every row, is what the joins below would add: with it all uses of the texts share one shuffle.
    texts = df.select(_key(text).alias("text_key"), pack(text).alias("packed")).where("text_key is not null") \
        .groupBy("text_key").agg(F.first("packed").alias("packed"))
    chunk = ["one", "two"]
    references = texts.mapInArrow(_references, "text_key binary, place long, one long, two long")
    owners = references.groupBy(*chunk).agg(F.count("*").alias("n"), F.min(F.struct("text_key", "place")).alias("owner")).where("n > 1")
    owned = owners.groupBy(F.col("owner.text_key").alias("text_key")).agg(F.collect_list("owner.place").alias("places"))
    encoded = texts.join(owned, "text_key").mapInArrow(_owned(definition), "one long, two long, ids binary")
    given = references.join(encoded, chunk).groupBy("text_key").agg(F.collect_list(F.struct("place", "ids")).alias("given"))
    return texts.join(given, "text_key", "left")


def encode_and_decode(df: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                      with_ids: bool = False) -> DataFrame:
    """Encode every text and decode it again; digests of both.

    Returns a row per input row: id, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the
    decoded text).  ``with_ids`` adds those integers as ``ids``.  Null counts as
    empty; other columns are ignored.
    """
    definition = _shared_definition(df, tokenizer_file)
    names = ["n_tokens", "ids_sha256", "decoded_sha256", *["ids"] * with_ids]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(definition())
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                ids = _ids(part, encoder)
                decoded = [encoder.decode(np.frombuffer(i, "<u4").tolist()) for i in ids]
                yield pa.RecordBatch.from_arrays([
                    part["text_key"], pa.array([len(i) // 4 for i in ids], pa.int64()),
                    pa.array([hashlib.sha256(i).hexdigest() for i in ids]),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in decoded]),
                    *[pa.array(ids, pa.binary())] * with_ids], ["text_key", *names])

    done = _with_shared_ids(df, definition, text_col).mapInArrow(
        digests, "text_key binary, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary" * with_ids)
    keys = df.select(F.col(id_col).alias("_id"), _key(F.coalesce(F.col(text_col), F.lit(""))).alias("text_key"))
    return keys.join(done, "text_key").select(F.col("_id").alias(id_col), *names)
