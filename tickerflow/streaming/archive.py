"""A tick archive that can be merged: JSON lines by date and ticker, written by a stream and merged beside it.

The stream leaves a small file per date, ticker and micro-batch under ``live``. Merging writes
whole days anew under ``merged``, with few files for each ticker. Nothing is changed in place:
a commit record says up to which batch ``merged`` reaches, and readers take later batches
from ``live``. So they see every tick once at any moment, also while a merge runs or after
it was stopped. Folders that a newer merge replaced stay until the archive's owner removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickerflow.functions.columns import NEW_YORK, local_date
from tickerflow.schemas import TICK_MESSAGES
from tickerflow.sinks.journal import Journal
from tickerflow.sources.messages import decode_ticks
from tickerflow.sources.streams import MessageSource, message_stream
from tickerflow.streaming.ticks import ARCHIVE_TIME_FORMAT

FOLDERS = ["date", "stock_ticker"]
LINES = {"format": "json", "timestampFormat": ARCHIVE_TIME_FORMAT}
# The lines repeat the ticker, because folder names cannot tell an empty one from null.
STORED = "seq bigint, ticker string, current_price double, time timestamp, date string, stock_ticker string"
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def start_mergeable_archive(spark: SparkSession, source: str | MessageSource, path: str, checkpoint: str,
                       tz: str = NEW_YORK) -> StreamingQuery:
    """Archive every message's tick once. One stream at a time may write to an archive."""
    def write(batch: DataFrame, batch_id: int) -> None:
        stream = spark.read.schema("id string").json(f"{checkpoint}/metadata").first()["id"]
        label = f"{stream}-{batch_id}-"
        journal = Journal(spark, f"{path}/live", label)
        if not journal.commits().where(F.col("run").startswith(label)).isEmpty():
            return
        ticks = decode_ticks(batch).select(
            "seq", F.col("stock_ticker").alias("ticker"), "current_price", "time",
            F.date_format(local_date("time", tz), "yyyy-MM-dd").alias("date"), "stock_ticker")
        # One file per folder and batch instead of one per task.
        journal.write("ticks", ticks.repartition(*FOLDERS), FOLDERS, **LINES)
        journal.commit(batch_id)

    return (message_stream(spark, source, TICK_MESSAGES).writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _load(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    """The stored lines of some folders under ``root``, each with the name and size of its file."""
    schema = T._parse_datatype_string(STORED)
    if not folders:
        return spark.createDataFrame([], schema).withColumns({
            "file": F.lit(None).cast("string"), "bytes": F.lit(None).cast("bigint")})
    lines = spark.read.schema(schema).option("basePath", root).option("timestampFormat", ARCHIVE_TIME_FORMAT)
    return lines.json([f"{root}/{f}" for f in folders]).select(
        *schema.names, F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_size").alias("bytes"))


def _merged_days(merged: Journal) -> DataFrame:
    """For every merged day the run that wrote it last."""
    days = merged.read("days", "date string, writer string")
    numbers = merged.commits().select(F.col("run").alias("writer"), "number")
    return days.join(numbers, "writer").groupBy("date").agg(F.max_by("writer", "number").alias("writer"))


def _parts(spark: SparkSession, path: str) -> tuple[Journal, Journal, DataFrame, DataFrame]:
    """Both journals, with the merged ticks and those of the batches after them.

    The names of days and of unmerged batches are all that is gathered here.
    """
    merged = Journal(spark, f"{path}/merged")
    live = Journal(spark, f"{path}/live")
    days = [f"run={r.writer}/date={NULL_FOLDER if r.date is None else r.date}" for r in _merged_days(merged).collect()]
    reached = -1 if merged.last is None else merged.last["position"]
    newest = -1 if live.last is None else live.last["number"]
    batches = live.commits().where(F.col("number").between(reached + 1, newest)).collect()
    return (merged, live, _load(spark, f"{merged.root}/ticks", days),
            _load(spark, f"{live.root}/ticks", [f"run={r.run}" for r in batches]))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every archived tick once, with the ``file`` that holds it."""
    _, _, old, new = _parts(spark, path)
    return old.unionByName(new).select("seq", F.col("ticker").alias("stock_ticker"), "current_price", "time", "date", "file")


def merge_archive(spark: SparkSession, path: str, file_size: int = 128 << 20) -> None:
    """Write the days that have new ticks anew, with files of about ``file_size`` bytes for each ticker.

    Other days are neither read nor written. Ticks without a time share one day.
    """
    merged, live, old, new = _parts(spark, path)
    if live.last is None or (merged.last is not None and merged.last["position"] == live.last["number"]):
        return
    days = merged.write("days", new.select("date", F.lit(merged.run).alias("writer")).distinct())
    touched = F.broadcast(days.select(F.col("date").alias("_day")))
    stored = old.join(touched, F.col("date").eqNullSafe(F.col("_day")), "left_semi").unionByName(new)
    ticks = stored.drop("file", "bytes")

    # The files' own sizes tell how much a folder holds, so its lines are parsed only once.
    sizes = (stored.select(*FOLDERS, "file", "bytes").distinct().groupBy(*FOLDERS).agg(F.sum("bytes").alias("_bytes"))
             .select(F.col("date").alias("_d"), F.col("stock_ticker").alias("_t"), F.ceil(F.col("_bytes") / file_size).alias("_files"))
             .where("_files > 1"))
    large = F.col("date").eqNullSafe(F.col("_d")) & F.col("stock_ticker").eqNullSafe(F.col("_t"))
    parts = ticks.join(sizes, large, "left").withColumn("_part", F.coalesce(F.pmod(F.xxhash64("seq"), "_files"), F.lit(0)))
    # Neighbouring tasks write the parts of one folder, so each becomes a file of its own.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    task = F.pmod(F.hash(*FOLDERS) + F.col("_part"), F.lit(tasks)).cast("int")
    spread = parts.withColumn("_task", task).repartitionById(tasks, "_task")
    merged.write("ticks", spread.select(*ticks.columns), FOLDERS, **LINES)
    merged.commit(live.last["number"])


def archive_folders(archive: DataFrame) -> DataFrame:
    """One row per date and ticker: its ticks, their first and last ``seq``, and the files that hold them."""
    return archive.groupBy(*FOLDERS).agg(F.count("*").alias("ticks"), F.min("seq").alias("first_seq"),
                                         F.max("seq").alias("last_seq"), F.count_distinct("file").alias("files"))
