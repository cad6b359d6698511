"""Secret scan: candidate credentials judged by how many owners hold the same value.

Every text is searched for assigned credentials, access keys and long hex
strings. Other credential-like values are then aggregated over the whole corpus
by distinct repositories and owners: a value that many owners share across many
repositories is a copied example; one that stays with its owner, or in a repository
that several owners work on, looks live and is reported as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.columns import let, read_documents
from tickerflow.session import work_root

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
# Values that mix cases and digits, and the public prefixes of well-known service tokens.
# A run is judged whole, from its first character on, whatever its length.
LIVE = (r"\b(?:gh[pousr]_[A-Za-z0-9]{30,}|xox[abprs]-[A-Za-z0-9-]{20,}|sk-[A-Za-z0-9_-]{20,}"
        r"|eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,})"
        r"|(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[A-Z0-9+/_-]*+[a-z])(?=[a-z0-9+/_-]*+[A-Z])"
        r"[A-Za-z0-9+/_-]{32,}+={0,2}(?![A-Za-z0-9+/_=-])")
KINDS = ("assign", "access", "hex", "live")


def _spans(text: Column, pattern: str, kind: int, value_group: int, least: int) -> Column:
    """Matches of ``pattern`` as (start, kind, end, value hash), leftmost first, without overlaps.

    Splitting by the pattern gives the text between the matches; the lengths of
    both give every match's place, counted in code points.
    """
    def placed(gaps: Column, found: Column) -> Column:
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)) if value_group else found
        lengths = F.transform(gaps, lambda gap, i: F.length(gap) + F.coalesce(F.length(F.get(found, i - 1)), F.lit(0)))
        ends = F.aggregate(lengths, F.array().cast("array<int>"), lambda acc, n: F.concat(
            acc, F.array(n + F.coalesce(F.get(acc, F.size(acc) - 1), F.lit(0)))))
        return let(values, lambda v: let(ends, lambda e: F.filter(
            F.transform(found, lambda match, i: F.struct(
                F.get(e, i).alias("start"), F.lit(kind).alias("kind"),
                (F.get(e, i) + F.length(match)).alias("end"),
                F.xxhash64(F.get(v, i)).alias("value"), F.length(F.get(v, i)).alias("size"))),
            lambda s: s["size"] >= least)))

    empty = F.array().cast("array<struct<start:int,kind:int,end:int,value:bigint,size:int>>")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(
        F.size(found) == 0, empty).otherwise(let(F.split(text, pattern, -1), lambda gaps: placed(gaps, found))))


def candidates(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """Per document the base spans and the other credential-like spans, without the texts."""
    text = F.coalesce(docs["text"], F.lit(""))
    base = F.concat(_spans(text, ASSIGN, 0, 2, 6), _spans(text, ACCESS, 1, 0, 20), _spans(text, HEX, 2, 0, 24))
    return docs.select("doc_id", F.xxhash64(text).alias("text_id"), F.col(repository).cast("string").alias("repository"),
                       F.col(owner).cast("string").alias("owner"),
                       F.sort_array(base).alias("base"), _spans(text, LIVE, 3, 0, 20).alias("other"))


def ownership(found: DataFrame) -> DataFrame:
    """For every candidate value, how many distinct repositories and owners hold it.

    Pairs are made distinct before they are counted, so a value copied into a
    third of the corpus is reduced in each task before the shuffle.
    """
    held = found.select("repository", "owner", F.explode(F.concat("base", "other")).alias("s"))
    pairs = held.select(F.col("s.value").alias("value"), "repository", "owner").distinct()
    return pairs.groupBy("value").agg(F.count_distinct("repository").alias("repositories"),
                                      F.count_distinct("owner").alias("owners"))


def find_secrets(docs: DataFrame, repository: str = "source", owner: str = "source",
                 most_owners: int = 2, most_repositories: int = 2) -> DataFrame:
    """One row per document: ``base`` spans, and ``live`` spans that the ownership count adds.

    ``text_id`` is a hash of the text, for tables in which texts share a ``doc_id``.

    A live span has a value that at most ``most_owners`` owners or at most
    ``most_repositories`` repositories hold; ``n_copied`` counts the document's
    values that more of both share. Null texts are
    empty, null owners count as nobody, equal rows are judged alike, and only
    the named columns are read, whatever else the table holds.
    """
    work_root(docs.sparkSession)
    found = candidates(docs, repository, owner).checkpoint()
    frequency = ownership(found)
    marked = found.where((F.size("base") > 0) | (F.size("other") > 0)).select("doc_id", "text_id", F.explode(F.concat(
        F.col("base"), F.expr("filter(other, o -> not exists(base, b -> b.start < o.end and o.start < b.end))")))
        .alias("s")).distinct()
    copied = (F.col("owners") > most_owners) & (F.col("repositories") > most_repositories)
    judged = (marked.join(frequency, marked["s.value"] == frequency["value"])
              .groupBy("doc_id", "text_id").agg(
                  F.sort_array(F.collect_set(F.when((F.col("s.kind") == 3) & ~copied,
                                                    F.col("s")))).alias("live"),
                  F.sum(copied.cast("long")).alias("n_copied")))
    return (found.select("doc_id", "text_id", "base").join(judged, ["doc_id", "text_id"], "left")
            .select("doc_id", "text_id", "base", F.coalesce("live", F.slice("base", 1, 0)).alias("live"),
                    F.coalesce("n_copied", F.lit(0).cast("long")).alias("n_copied")))


def _written(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and places of the secrets of every document."""
    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    found = find_secrets(read_documents(spark, tables_dir))
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
        _written(F.sort_array(F.concat("base", "live"))).alias("spans"),
        F.size("live").cast("long").alias("n_live"), "n_copied")


def mask_secrets(docs: DataFrame, mask: str = "<secret>") -> DataFrame:
    """``docs`` with every found secret replaced by ``mask``; other texts stay as they are.

    Overlapping spans are masked once. All columns of ``docs`` keep their names
    and order; ``n_chars``, where there is one, follows the new text.
    """
    hits = find_secrets(docs).select(
        "doc_id", "text_id", F.sort_array(F.concat("base", "live")).alias("spans")).where(F.size("spans") > 0).distinct()
    # The document's own columns travel inside a struct, so that none can clash.
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    joined = rows.join(hits, (F.col("doc.doc_id") == F.col("doc_id"))
                       & (F.xxhash64(F.coalesce("doc.text", F.lit(""))) == F.col("text_id")), "left")

    def masked(text: Column, spans: Column) -> Column:
        reach = F.aggregate(spans, F.array(F.lit(0)), lambda acc, s: F.concat(
            acc, F.array(F.greatest(F.get(acc, F.size(acc) - 1), s["end"]))))
        return let(reach, lambda r: F.concat(
            F.array_join(F.transform(spans, lambda s, i: F.when(
                (s["start"] >= F.get(r, i)) , F.concat(
                    F.substring(text, F.get(r, i) + 1, s["start"] - F.get(r, i)), F.lit(mask))).otherwise(F.lit(""))), ""),
            F.substring(text, F.get(r, F.size(spans)) + 1, F.length(text))))

    clean = F.col("spans").isNull()
    own = {c: F.col("doc").getField(c) for c in docs.columns}
    text = F.when(clean, own["text"]).otherwise(masked(own["text"], F.col("spans")))
    changed = {"text": text, "n_chars": F.when(clean, own.get("n_chars", F.lit(0))).otherwise(F.length(text))}
    return joined.select(*[changed.get(c, own[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])
