"""Sequence packing: best-fit decreasing per partition, certified by lower bounds.

Documents are dealt into partitions of bounded size and packed there. A bound from
dual-feasible functions says how few sequences each partition could need. Where
the packing needs more, neighbouring partitions put the documents of their
sequences with room together and pack those again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.columns import read_documents
from tickerflow.llm.tokens import END_OF_TEXT, chunks, encoder, tokenizer_path
from tickerflow.session import work_root

PIECES = "doc_id bigint, piece int, start bigint, length int, ids_crc32 bigint"
PACKED = PIECES + ", part bigint, bin int, place int, gap int"


def cut_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int = END_OF_TEXT) -> DataFrame:
    """The token pieces of every document: whole if it fits, else cut so that all but the first are full."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for a, b in chunks(texts, 2_000_000):
                rows = []
                for doc_id, ids in zip(doc_ids[a:b], encoder(tokenizer).encode(texts[a:b])):
                    ids += end
                    n = len(ids) // 4
                    borders = [0, *range(n % size or size, n, size), n]
                    rows += [(doc_id, k, s, e - s, zlib.crc32(ids[4 * s:4 * e]))
                             for k, (s, e) in enumerate(zip(borders, borders[1:]))]
                yield pa.RecordBatch.from_pandas(
                    pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype(
                        {"piece": "int32", "length": "int32"}), preserve_index=False)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def fewest_bins(lengths: np.ndarray, size: int) -> int:
    """Lower bound for the number of bins, the best of a family of dual-feasible functions.

    For each threshold, pieces that leave less room than it count as full, smaller
    ones as nothing, and the rest as they are.
    """
    count = np.bincount(lengths, minlength=size + 1).astype(np.int64)
    weight = np.cumsum(count * np.arange(size + 1))
    number = np.cumsum(count)
    t = np.arange(0, size // 2 + 1)
    full = number[size] - number[size - t]
    between = weight[size - t] - np.where(t > 0, weight[np.maximum(t - 1, 0)], 0)
    return int((full + -(-between // size)).max())


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: bin and place of every piece, and the room left in each bin."""
    bins, places = np.zeros(len(lengths), np.int32), np.zeros(len(lengths), np.int32)
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    mask, n = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fits = mask >> need
        if fits:
            room = need + (fits & -fits).bit_length() - 1
            own = with_room[room].pop()
            if not with_room[room]:
                mask ^= 1 << room
        else:
            room, own = size, n
            n += 1
        bins[i], places[i] = own, size - room
        with_room[room - need].append(own)
        mask |= 1 << (room - need)
    rooms = np.zeros(n, np.int32)
    for room, own in enumerate(with_room):
        rooms[own] = room
    return bins, places, rooms


def pack(pieces: DataFrame, size: int, most_pieces: int = 50_000, rounds: int = 2, merge: int = 8) -> DataFrame:
    """Assigns every piece a ``sequence_id`` and an ``offset`` in it.

    Each task packs about ``most_pieces`` pieces. In every further round, ``merge``
    partitions whose bin count exceeds its lower bound repack the pieces of their
    bins with room together, and keep the result if it saves a bin. Pieces of full
    length are sequences of their own. An empty table gives an empty result.
    """
    def first(pdf: pd.DataFrame) -> pd.DataFrame:
        lengths = pdf["length"].to_numpy()
        bins, places, rooms = best_fit(lengths, size)
        gap = len(rooms) - fewest_bins(lengths, size)
        # Only bins with room take part in an exchange.
        return pdf.assign(bin=bins, place=places, gap=np.where(rooms[bins] > 0, gap, 0).astype(np.int32))

    def again(pdf: pd.DataFrame) -> pd.DataFrame:
        lengths = pdf["length"].to_numpy()
        bins, places, rooms = best_fit(lengths, size)
        before = len(pdf[["part", "bin"]].drop_duplicates())
        if len(rooms) >= before:
            return pdf.drop(columns="group").assign(gap=0)
        gap = len(rooms) - fewest_bins(lengths, size)
        return pdf.drop(columns="group").assign(
            part=pdf["group"], bin=bins, place=places, gap=np.where(rooms[bins] > 0, gap, 0).astype(np.int32))

    spark = pieces.sparkSession
    work_root(spark)
    pieces = pieces.checkpoint()
    n_parts = pieces.count() // most_pieces + 1
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_parts)))
    packed = dealt.groupBy("part").applyInPandas(first, PACKED)
    base = 0
    for _ in range(rounds if n_parts > 1 else 0):
        packed = packed.checkpoint()
        base, n_parts = base + n_parts, n_parts // merge + 1
        open_bins = packed.where("gap > 0").withColumn(
            "group", F.lit(base) + F.pmod(F.col("part"), F.lit(n_parts)))
        packed = packed.where("gap <= 0").unionByName(open_bins.groupBy("group").applyInPandas(again, PACKED))
    return packed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
                         (F.shiftleft("part", 32) + F.col("bin")).alias("sequence_id"),
                         F.col("place").cast("long").alias("offset"))


def pack_documents(docs: DataFrame, size: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """Packs all documents into sequences of at most ``size`` tokens, each document closed by an end token.

    Null and empty texts are an end token alone, and repeated documents are packed
    repeatedly. Only ``doc_id`` and ``text`` are read.
    """
    return pack(cut_pieces(docs, tokenizer or tokenizer_path("byte_bpe_50k.json"), size), size)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack_documents(read_documents(spark, tables_dir))
