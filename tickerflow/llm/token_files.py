"""Token tables: the ids of every document as Parquet list columns in document order.

Ids are dictionary-encoded, row groups and pages are small, and page indexes
are written, so a reader can fetch some documents or only the counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.llm.columns import read_documents
from tickerflow.llm.tokens import chunks, encoder, tokenizer_path
from tickerflow.session import new_work_dir

LAYOUT = {
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "compression": "zstd",
}


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Encode every text, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    Null and empty texts hold ``end_id`` alone; repeated documents are written
    repeatedly; other columns are left out. Returns the stored table: ``doc_id``,
    ``ids``, ``n_tokens``, ``part``, the place of the row's file in the order, and ``inside``,
    the number of ids before the row in its file.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, end, inside = TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes(), 0
        for batch in batches:
            doc_ids, texts = batch.column(0), batch.column(1).to_pylist()
            for a, b in chunks(texts, 2_000_000):
                ids = [x + end for x in encoder(tokenizer).encode(texts[a:b])]
                sizes = np.array([len(x) // 4 for x in ids], np.int32)
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.slice(a, b - a), pa.ListArray.from_arrays(pa.array(offsets), values), pa.array(sizes),
                     pa.array(np.full(b - a, part, np.int32)), pa.array(inside + offsets[:-1].astype(np.int64))],
                    ["doc_id", "ids", "n_tokens", "part", "inside"])
                inside += len(values)

    spark = docs.sparkSession
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(count, "doc_id").sortWithinPartitions("doc_id")
    schema = "doc_id bigint, ids array<int>, n_tokens int, part int, inside bigint"
    ordered.mapInArrow(encode, schema).write.options(**LAYOUT).parquet(path)
    return spark.read.schema(schema).parquet(path)


def with_starts(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """``rows`` of the stored table with ``start``, the number of ids in all documents before, for part and inside.

    Only sums per file are added up over the whole table.
    """
    sizes = stored.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return rows.join(files, "part").withColumn("start", F.col("before") + F.col("inside")).drop("part", "inside", "before")


def token_digests(stored: DataFrame) -> DataFrame:
    """Place, count and CRC-32 of every stored document's ids."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            offsets, values = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4", copy=False)
            crc = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(np.diff(offsets), pa.int64()), pa.array(crc, pa.int64())],
                ["doc_id", "part", "inside", "n_tokens", "ids_crc32"])

    return stored.select("doc_id", "part", "inside", "ids").mapInArrow(
        digest, "doc_id bigint, part int, inside bigint, n_tokens bigint, ids_crc32 bigint")


def token_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the token table of all documents and describes it as read back from its files."""
    stored = write_tokens(read_documents(spark, tables_dir), new_work_dir(spark, "tokens"),
                          tokenizer_path("word_bpe_49k.json"))
    return with_starts(token_digests(stored), stored).select("doc_id", "start", "n_tokens", "ids_crc32")
