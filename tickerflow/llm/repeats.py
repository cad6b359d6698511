"""Removes byte strings that occurred before, anywhere in the corpus, by refining buckets of a suffix order.

The strings that start at neighbouring places mostly hold the same smallest q-gram,
which names their first bucket. A bucket in which all strings lie in equal stretches of
text needs no more work: every stretch but the first is a repeat. In the others, the
strings are told apart by the buckets of the blocks that start further on, and those
results are used again for blocks twice as long, until whole strings are compared.

Buckets are refined in one task each, but for large ones, such as those of a line that many
texts have between other lines: their strings are refined on the cluster, where every round
groups them by their bucket and drops those that are alone in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.llm.columns import read_documents
from tickerflow.llm.groups import smaller, whole_groups
from tickerflow.llm.hashing import _BASE, _INVERSE, mix, powers
from tickerflow.llm.tokens import chunks
from tickerflow.session import work_root

LENGTH = 100
BLOCK = 32


def _sums(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(raw)), out=sums[1:])
    return sums, powers(_INVERSE, len(raw) + 1)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``width`` neighbours, by windows that double."""
    done = 1
    while done * 2 <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return pick(values[:len(values) - rest], values[rest:])


def stretches(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of string starts with the same smallest q-gram: text index, first and last start, bucket, content hash.

    The last array tells which of them may repeat themselves, because their q-gram
    comes again before it has left a string.
    """
    raw = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    begin = np.cumsum(sizes) - sizes
    if len(raw) < LENGTH:
        return (np.empty(0, np.int64),) * 6
    sums, scale = _sums(raw)
    grams = mix((sums[BLOCK:] - sums[:-BLOCK]) * scale[:len(raw) - BLOCK + 1])
    span = LENGTH - BLOCK + 1
    low = _sliding(grams, span, np.minimum)
    owner = np.repeat(np.arange(len(texts)), sizes)
    inside = owner[:len(low)] == owner[LENGTH - 1:]
    new = np.ones(len(low), bool)
    new[1:] = (low[1:] != low[:-1]) | (owner[1:len(low)] != owner[:len(low) - 1])
    first = np.flatnonzero(new & inside)
    ends = np.append(np.flatnonzero(new), len(low))
    last = ends[np.searchsorted(ends, first, side="right")] - 1
    last = np.minimum(last, (begin + sizes)[owner[first]] - LENGTH)
    content = mix((sums[last + LENGTH] - sums[first]) * scale[first])
    own = owner[first]
    none = np.zeros(span - 1, np.uint64)
    places = np.flatnonzero(_sliding(np.concatenate([none, low * inside, none]), span, np.maximum) == grams)
    places = places[np.argsort(grams[places], kind="stable")]
    soon = (grams[places[1:]] == grams[places[:-1]]) & (np.diff(places) <= span)
    periodic = np.isin(low[first], grams[places[1:]][soon])
    return own, first - begin[own], last - begin[own], low[first], content, periodic


def repeated_starts(pieces: list[bytes]) -> list[tuple[int, int, int]]:
    """The runs of strings that an earlier piece, or an earlier place of the same piece, also holds.

    Returned as (piece, first start, last start).
    """
    raw = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    begin = np.cumsum(sizes) - sizes
    sums, scale = _sums(raw)
    bucket = mix((sums[BLOCK:] - sums[:-BLOCK]) * scale[:len(raw) - BLOCK + 1])
    width = BLOCK
    while width < LENGTH:
        step = min(width, LENGTH - width)
        bucket = mix(bucket[:-step] * _BASE + bucket[step:])
        width += step
    counts = sizes - LENGTH + 1
    piece = np.repeat(np.arange(len(pieces)), counts)
    start = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    keys = bucket[begin[piece] + start]
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), bool)
    again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    hit = np.flatnonzero(again)
    if not len(hit):
        return []
    cut = np.flatnonzero((np.diff(hit) != 1) | (np.diff(piece[hit]) != 0)) + 1
    a, b = hit[np.append(0, cut)], hit[np.append(cut - 1, len(hit) - 1)]
    return list(zip(piece[a].tolist(), start[a].tolist(), start[b].tolist()))


def refined_buckets(table: pa.Table, borders: np.ndarray, most_bytes: int = 200_000) -> Iterator[pa.RecordBatch]:
    """The repeated starts in a table of whole buckets, which lie between ``borders``.

    The arrays for a piece take many times its length, so only buckets of about ``most_bytes`` are compared at once.
    """
    doc_ids, firsts = table.column("doc_id").to_numpy(), table.column("first").to_numpy()
    pieces = table.column("piece").to_pylist()
    sizes = np.cumsum([len(p) for p in pieces])[borders[1:] - 1]
    a = 0
    for b in borders[1:][np.diff(sizes // most_bytes, append=-1) != 0].tolist():
        found = np.array(repeated_starts(pieces[a:b]), np.int64).reshape(-1, 3)
        own = found[:, 0] + a
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc_ids[own]), pa.array((firsts[own] + found[:, 1]).astype(np.int32)),
             pa.array((firsts[own] + found[:, 2]).astype(np.int32))], ["doc_id", "first", "last"])
        a = b


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its text as compressed bytes, since all texts travel to where their repeats are known."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack_text = zstandard.ZstdCompressor(level=1).compress
        for batch in smaller(batches):
            texts = [pack_text((t or "").encode()) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], ["doc_id", "packed"])

    return docs.select("doc_id", "text").mapInArrow(pack, "doc_id bigint, packed binary")


def refine_on_cluster(pieces: DataFrame) -> DataFrame:
    """The starts in ``pieces`` of strings that came before, as ``doc_id``, ``first`` and ``last`` (the same place).

    The first round names each string by its bucket and the block at its start, each further round by its
    last name and the next block. Strings alone under their name are done. Names are combined before
    they are shuffled, so one that many strings share does no harm.
    """
    ends = sorted({*range(BLOCK, LENGTH, BLOCK), LENGTH})

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, doc_ids, firsts, texts = (batch.column(k) for k in range(4))
            for a, b in chunks(texts.to_pylist(), 20_000):
                own = texts.slice(a, b - a).to_pylist()
                raw, sizes = np.frombuffer(b"".join(own), np.uint8), np.array([len(p) for p in own])
                sums, scale = _sums(raw)
                blocks = mix((sums[BLOCK:] - sums[:-BLOCK]) * scale[:len(raw) - BLOCK + 1])
                counts = sizes - LENGTH + 1
                piece = np.repeat(np.arange(len(own)), counts)
                start = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
                at = (np.cumsum(sizes) - sizes)[piece] + start
                names = [blocks[at + end - BLOCK].view(np.int64) for end in ends]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(buckets.to_numpy()[a:b][piece]), pa.array(doc_ids.to_numpy()[a:b][piece]),
                     pa.array((firsts.to_numpy()[a:b][piece] + start).astype(np.int32)),
                     *[pa.array(n) for n in names]], ["bucket", "doc_id", "first", *[f"block{k}" for k in range(len(ends))]])

    strings = pieces.mapInArrow(name, "bucket bigint, doc_id bigint, first int, " + ", ".join(
        f"block{k} bigint" for k in range(len(ends))))
    for k in range(len(ends)):
        strings = strings.withColumn("bucket", F.xxhash64("bucket", f"block{k}")).drop(f"block{k}")
        origin = F.min(F.struct("doc_id", "first"))
        shared = strings.groupBy("bucket").agg(F.count("*").alias("n"), origin.alias("origin")).where("n > 1")
        strings = strings.join(shared.select("bucket", "origin"), "bucket").select(*strings.columns, "origin").checkpoint()
        repeated = strings.where(F.struct("doc_id", "first") > F.col("origin"))
        strings = strings.drop("origin")
    return repeated.select("doc_id", "first", F.col("first").alias("last"))


def remove_repeats(docs: DataFrame, most_pieces: int = 10_000) -> DataFrame:
    """``doc_id``, the ``kept`` bytes of its text, and ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte goes if a string of LENGTH bytes that covers it also starts earlier: in a
    document with a smaller ``doc_id``, or further up in the same one. Null texts are
    empty, and shorter texts stay whole. ``doc_id`` must be unique; other columns are
    not read. Buckets with more than ``most_pieces`` open pieces are refined on the cluster.
    """
    work_root(docs.sparkSession)
    docs = docs.select("doc_id", "text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in smaller(batches):
            doc_ids = batch.column(0).to_numpy()
            texts = [(t or "").encode() for t in batch.column(1).to_pylist()]
            for a, b in chunks(texts):
                own, first, last, bucket, content, periodic = stretches(texts[a:b])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket.view(np.int64)), pa.array(content.view(np.int64)), pa.array(doc_ids[a:b][own]),
                     pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)), pa.array(periodic.astype(bool))],
                    ["bucket", "content", "doc_id", "first", "last", "periodic"])

    bucket = Window.partitionBy("bucket")
    ordered = bucket.orderBy("content", "doc_id", "first")
    scanned = docs.mapInArrow(
        scan, "bucket bigint, content bigint, doc_id bigint, first int, last int, periodic boolean")
    shared = (scanned.withColumn("before", F.lag("content").over(ordered))
              .withColumn("low", F.min("content").over(bucket)).withColumn("high", F.max("content").over(bucket))
              .withColumn("whole", F.coalesce(F.col("before") == F.col("content"), F.lit(False)))
              .where(F.col("whole") | (F.col("low") != F.col("high")) | F.col("periodic")).select("bucket", "doc_id", "first", "last", "whole").checkpoint())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for doc_id, text, found in zip(*(batch.column(k).to_pylist() for k in range(3))):
                raw = unpack(text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f["bucket"] for f in found], pa.int64()), pa.array([doc_id] * len(found), pa.int64()),
                     pa.array([f["first"] for f in found], pa.int32()),
                     pa.array([raw[f["first"]:f["last"] + LENGTH] for f in found], pa.binary())],
                    ["bucket", "doc_id", "first", "piece"])

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, borders in whole_groups(batches, 1):
            yield from refined_buckets(table, borders)

    opened = shared.where("not whole")
    large = opened.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > most_pieces).select(
        "bucket", F.lit(True).alias("large")).checkpoint()
    texts = packed(docs)

    def pieces(places: DataFrame) -> DataFrame:
        found = places.groupBy("doc_id").agg(F.collect_list(F.struct("bucket", "first", "last")).alias("found"))
        return texts.join(found, "doc_id").select("doc_id", "packed", "found").mapInArrow(
            cut, "bucket bigint, doc_id bigint, first int, piece binary")

    refined = (pieces(opened.join(large, "bucket", "left_anti")).repartition("bucket")
               .sortWithinPartitions("bucket", "doc_id", "first").mapInArrow(refine, "doc_id bigint, first int, last int"))
    if not large.isEmpty():
        refined = refined.unionByName(refine_on_cluster(pieces(opened.join(large, "bucket", "left_semi"))))
    repeats = (shared.where("whole").select("doc_id", "first", "last").unionByName(refined)
               .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("repeats")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in smaller(batches):
            rows = []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                raw, kept, at, spans = unpack(text), [], 0, 0
                for f in found or ():
                    if f["first"] > at or not spans:
                        kept.append(raw[at:f["first"]])
                        spans += 1
                    at = max(at, f["last"] + LENGTH)
                kept.append(raw[at:])
                rows.append((b"".join(kept), len(raw), spans))
            kept, n, spans = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), pa.array(n, pa.int64()),
                 pa.array([a - len(k) for a, k in zip(n, kept)], pa.int64()), pa.array(spans, pa.int64())],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return texts.join(repeats, "doc_id", "left").select("doc_id", "packed", "repeats").mapInArrow(
        remove, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    return remove_repeats(read_documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
