"""The tick archive: every tick is read once before, during and after a merge."""

import datetime as dt
import json

import pytest

from tickerflow.schemas import TICK_MESSAGES
from tickerflow.sinks.journal import Journal
from tickerflow.streaming import archive as AR

START = dt.datetime(2024, 3, 12, 14)


def message(seq, ticker, day=12):
    """A made-up tick message, or a broken one without a ticker."""
    value = "{" if ticker is None else json.dumps(
        {"stock_ticker": ticker, "current_price": seq / 3, "time": f"2024-03-{day} 10:00:00.{seq:06d}-04:00"})
    return seq, START, value


def archive(spark, folder, rows):
    """Take up ``rows`` as one more micro-batch of the same stream."""
    spark.createDataFrame(rows, TICK_MESSAGES).coalesce(1).write.mode("append").parquet(f"{folder}/in")
    AR.start_mergeable_archive(spark, f"{folder}/in", f"{folder}/archive", f"{folder}/checkpoint").awaitTermination()


def state(spark, folder):
    ticks = AR.read_archive(spark, f"{folder}/archive")
    return (sorted(r.seq for r in ticks.collect()),
            {(r.date, r.stock_ticker): (r.ticks, r.files) for r in AR.archive_folders(ticks).collect()})


def test_merges_leave_one_file_and_every_tick_once(spark, scratch, monkeypatch):
    archive(spark, scratch, [message(1, "A"), message(2, ""), message(3, None), message(4, "B", 13)])
    archive(spark, scratch, [message(5, "A"), message(6, None), message(7, "A", 13)])
    assert state(spark, scratch)[1][("2024-03-12", "A")] == (2, 2)

    def stop(self, position):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(Journal, "commit", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            AR.merge_archive(spark, f"{scratch}/archive")
    assert state(spark, scratch)[0] == [1, 2, 3, 4, 5, 6, 7]

    write = Journal.write

    def write_beside_the_stream(self, table, *args, **options):
        stored = write(self, table, *args, **options)
        if self.root.endswith("merged") and table == "days":
            archive(spark, scratch, [message(8, "A")])
        return stored

    with monkeypatch.context() as patch:
        patch.setattr(Journal, "write", write_beside_the_stream)
        AR.merge_archive(spark, f"{scratch}/archive")
    seqs, folders = state(spark, scratch)
    assert seqs == [1, 2, 3, 4, 5, 6, 7, 8] and folders[("2024-03-12", "A")] == (3, 2)

    AR.merge_archive(spark, f"{scratch}/archive")
    before = {r.run for r in Journal(spark, f"{scratch}/archive/merged").commits().collect()}
    AR.merge_archive(spark, f"{scratch}/archive")
    assert {r.run for r in Journal(spark, f"{scratch}/archive/merged").commits().collect()} == before
    assert state(spark, scratch) == ([1, 2, 3, 4, 5, 6, 7, 8], {
        ("2024-03-12", "A"): (3, 1), ("2024-03-12", ""): (1, 1), (None, None): (2, 1),
        ("2024-03-13", "A"): (1, 1), ("2024-03-13", "B"): (1, 1)})


def test_large_folders_get_several_files_and_keep_microseconds(spark, scratch):
    archive(spark, scratch, [message(i, "A") for i in range(300)])
    AR.merge_archive(spark, f"{scratch}/archive", file_size=8000)
    seqs, folders = state(spark, scratch)
    assert seqs == list(range(300)) and 1 < folders[("2024-03-12", "A")][1] <= 5
    times = {r.seq: r.time for r in AR.read_archive(spark, f"{scratch}/archive").collect()}
    assert times[299] == dt.datetime(2024, 3, 12, 14, 0, 0, 299)
