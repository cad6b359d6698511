"""Benchmark decontamination by templates: finds benchmark questions also where their values were changed.

Numbers, names and units become typed placeholders, so a question with other
values keeps its template. Template windows of documents are joined with those of
the benchmark by hash. A run of matching windows counts as a leak only if it
replaces each benchmark value by one value throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.columns import let, read_documents

WINDOW = 8
# A window with fewer other tokens is told from ordinary text by its values as well.
LEAST_LITERAL = 5
# A token may start with the marks that end the sentence, clause or line before it.
MARKS = ".!?:;\n\r\t \"'("
TOKEN = r"""(?:[.!?:;\n][.!?:;\s"'(]*)?(?:\p{L}+|\p{N}+(?:[.,]\p{N}+)*)"""
UNITS = ("mm cm m km inch inches feet foot miles mile mg g kg lb pounds ml l litres liters "
         "s sec seconds minutes min hours h days weeks months years cents dollars euros percent degrees").split()
NUMBER, NAME, UNIT = 1, 2, 3
# Above this many benchmark windows the join shuffles instead of sending them to every executor.
MOST_BROADCAST = 1_000_000


def _windows(text: Column, widths: list[int] | None = None, inside: bool = False) -> Column:
    """All template windows: hash, position, width, and the values that their placeholders hold.

    Without ``widths`` they have WINDOW tokens, or all tokens of a shorter text. Shorter
    windows must stand alone, as a sentence, clause or line. Any capitalised word may be
    a name, but for one at the very start, unless the text is read as if it stood ``inside`` another.
    """
    def literal(x: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(F.lower(x)), 1)

    def codes(tokens: Column) -> Column:
        def code(x: Column, i: Column) -> Column:
            number = x.between("0", ":")
            capital = x.between("A", "[") | ((x > "\x7f") & (F.substring(x, 1, 1) != F.lower(F.substring(x, 1, 1))))
            name = capital & (F.substring(x, 2, 1) != F.upper(F.substring(x, 2, 1)))
            return (F.when(number, F.lit(NUMBER))
                    .when(name if inside else (i > 0) & name, F.lit(NAME))
                    .when((i > 0) & F.get(tokens, i - 1).between("0", ":") & F.lower(x).isin(*UNITS), F.lit(UNIT))
                    .otherwise(literal(x)))
        return F.transform(tokens, code)

    none = F.array().cast("array<struct<window:bigint,at:int,width:int,slots:string>>")

    def windows(marked: Column, tokens: Column, code: Column, width: Column) -> Column:
        def border(at: Column) -> Column:
            return (at == 0) | (at == F.size(code)) | (F.get(marked, at) != F.get(tokens, at))

        def keyed(own: Column, at: Column, literal: Column) -> Column:
            held = F.when(literal == width, F.lit("")).otherwise(F.array_join(F.transform(
                own, lambda c, k: F.when(c <= UNIT, F.get(tokens, at + k))), "\x01"))
            return let(held, lambda slots: F.struct(
                F.when(literal >= LEAST_LITERAL, F.xxhash64(own)).otherwise(F.xxhash64(own, slots)).alias("window"),
                at.alias("at"), width.alias("width"), slots.alias("slots")))

        def window(at: Column) -> Column:
            return let(F.slice(code, at + 1, width), lambda own: let(
                F.size(F.filter(own, lambda c: c > UNIT)), lambda literal: keyed(own, at, literal)))

        starts = F.sequence(F.lit(0), F.size(code) - width)
        alone = F.filter(starts, lambda at: border(at) & border(at + width))
        return F.when((width < 1) | (F.size(code) < width), none).otherwise(
            F.transform(F.when(width < WINDOW, alone).otherwise(starts), window))

    def all_windows(marked: Column, tokens: Column, code: Column) -> Column:
        if widths is None:
            return let(F.least(F.size(code), F.lit(WINDOW)), lambda width: windows(marked, tokens, code, width))
        return F.concat(*[windows(marked, tokens, code, F.lit(width)) for width in widths])

    # Digits and letters sort behind the marks, but for some marks between them.
    bare = lambda x: F.when((x < "A") & ~x.between("0", ":"), F.ltrim(x, F.lit(MARKS))).otherwise(x)
    return let(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)), lambda marked: let(
        F.transform(marked, bare), lambda tokens: let(codes(tokens), lambda code: all_windows(marked, tokens, code))))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Every template window of every distinct item, with its place, its values and the item's number of windows."""
    items = benchmark.where(F.col("text").isNotNull()).groupBy("text").agg(F.min("item_id").alias("item_id"))
    found = items.select("item_id", F.array_union(_windows(F.col("text")), _windows(F.col("text"), inside=True)).alias("w"))
    return found.select("item_id", (F.array_max("w.at") + 1).alias("item_windows"), F.inline("w")).select(
        "window", "width", "item_id", "item_windows", F.col("at").alias("item_at"), F.col("slots").alias("item_slots"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_windows: int = 2,
               least_consistency: float = 0.8) -> DataFrame:
    """One row per contaminated document: the item it repeats most, and how closely.

    A leak is a run of ``least_windows`` or more matching windows at one distance
    between document and item, so any passage of WINDOW + ``least_windows`` - 1
    shared tokens is found; an item with fewer windows must match in all of them,
    and one of fewer than WINDOW tokens also in its values, and stand alone there.
    ``consistency`` is the share of an item's names and units that are replaced by one
    value throughout; numbers may be equal by chance and part. Null texts have no windows.
    Repeated items count once. Only ``doc_id`` and ``text`` are read.
    """
    known = benchmark_windows(benchmark)
    widths = {r["width"]: r["count"] for r in known.groupBy("width").count().collect()}
    if sum(widths.values()) <= MOST_BROADCAST:
        known = F.broadcast(known)
    own = docs.select("doc_id", F.inline(_windows(F.coalesce("text", F.lit("")), sorted(widths) or [WINDOW]))).drop("width")
    hits = own.join(known, "window")
    values = F.arrays_zip(F.split("item_slots", "\x01").alias("item"), F.split("slots", "\x01").alias("own"))
    runs = (hits.groupBy("doc_id", "item_id", "item_windows", (F.col("at") - F.col("item_at")).alias("shift"))
            .agg(F.countDistinct("at").alias("n_windows"), F.min("at").alias("first_token"),
                 F.array_distinct(F.flatten(F.collect_set(F.when(F.col("slots") != "", values)))).alias("pairs")))
    named = F.filter("pairs", lambda p: ~p["item"].between("0", ":"))
    replaced = F.size(F.array_distinct(F.transform(named, lambda p: F.lower(p["item"]))))
    changed = F.size(F.filter("pairs", lambda p: p["item"] != p["own"]))
    leaks = (runs.withColumn("consistency", F.when(F.size(named) == 0, F.lit(1.0)).otherwise(
                 replaced / F.size(named)))
             .withColumn("n_changed", changed)
             .where((F.col("n_windows") >= F.least(F.lit(least_windows), "item_windows")) & (F.col("consistency") >= least_consistency)))
    best = F.max(F.struct("n_windows", -F.col("n_changed"), -F.col("item_id"), "consistency", "n_changed", "first_token", "item_id"))
    return leaks.groupBy("doc_id").agg(best.alias("b"), F.countDistinct("item_id").alias("n_items")).select(
        "doc_id", "b.item_id", "b.n_windows", "b.consistency", "b.n_changed", "b.first_token", "n_items")


def leak_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that repeat a benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return find_leaks(read_documents(spark, tables_dir), benchmark)


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that repeat a benchmark item.

    Null and empty texts stay, rows with one ``doc_id`` go or stay together, and an empty table stays empty.
    """
    leaks = find_leaks(docs, benchmark).select(F.col("doc_id").alias("_leaked"))
    return docs.join(leaks, docs["doc_id"] == leaks["_leaked"], "left_anti")
