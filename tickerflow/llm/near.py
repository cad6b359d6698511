"""Exact Jaccard similarity join of texts as a metric-space join.

One minus the Jaccard similarity of two shingle sets is a metric. Documents that can
be close share a neighbourhood, whose pivot they are compared with; inside it, pivots
divide the documents into Voronoi regions, the triangle inequality says which documents
near a border must also be in the next region, and regions are joined recursively.

Neighbourhoods come from the pigeonhole principle. Shingles are dealt by hash into one
class more than two linked sets can differ in, so the sets agree in some class. This
loses no link, and unrelated texts, which are all at distance one from any pivot, are
never compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.llm.columns import read_documents
from tickerflow.llm.components import connected_components
from tickerflow.llm.groups import whole_groups
from tickerflow.llm.hashing import mix, shingle_sets
from tickerflow.llm.tokens import chunks
from tickerflow.session import new_work_dir

SPARE = 3
GROWTH = 1.5
LEAST_BINS, MOST_BINS = 512, 65536


def size_groups(n: int, percent: int) -> list[tuple[int, int]]:
    """The size groups in which a set of ``n`` shingles can meet a partner: (largest size, allowed difference)."""
    groups, low = [], 1
    while low * percent <= n * 100:
        high = int(low * GROWTH)
        if high >= n:
            groups.append((high, 2 * high * (100 - percent) // (100 + percent)))
        low = high + 1
    return groups


def signatures(own: np.ndarray, percent: int) -> np.ndarray:
    """One hash for every class of a set's shingles but the weakest; linked sets that differ share at least one.

    There are more classes than needed, and as many are left out: those with the fewest shingles, which
    unrelated texts with a common passage share most often. Both of two linked sets order the classes
    they share in the same way, so together they leave out no more of these than one of them does.
    """
    out = [np.empty(0, np.uint64)]
    for high, difference in size_groups(len(own), percent):
        if difference == 0:
            continue  # only equal sets can be linked
        spare = SPARE + difference // 4
        classes = difference + 1 + spare
        dealt = ((own >> np.uint64(20)) % np.uint64(classes)).astype(np.int64)
        order = np.argsort(dealt, kind="stable")
        dealt, rows = dealt[order], own[order]
        starts = np.flatnonzero(np.diff(dealt, prepend=-1))
        content = np.zeros(classes, np.uint64)
        content[dealt[starts]] = np.add.reduceat(mix(rows ^ np.uint64(high)), starts)
        signed = mix(content + mix(np.arange(classes, dtype=np.uint64) + np.uint64(high << 20)))
        out.append(signed[np.lexsort((signed, np.bincount(dealt, minlength=classes)))[spare:]])
    return np.concatenate(out)


def profile(own: np.ndarray) -> bytes:
    """For some bins, a bit each: whether an odd number of a set's shingles falls in it.

    Two profiles never differ in more bits than the sets do in shingles, so a large
    difference rules a link out without the texts. Bins grow with the set, in powers
    of two, so that few differences cancel out at any size.
    """
    bins = min(max(LEAST_BINS, 1 << len(own).bit_length()), MOST_BINS)
    odd = np.bincount((own >> np.uint64(40)).astype(np.int64) % bins, minlength=bins) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def folded(profiles: list[bytes]) -> np.ndarray:
    """Profiles brought to the fewest bins among them, one row each."""
    size = min(map(len, profiles)) // 8
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(p, np.uint64).reshape(-1, size), axis=0) for p in profiles])


def possible_groups(profiles: np.ndarray, sizes: np.ndarray, percent: int) -> list[np.ndarray]:
    """Groups of two or more sets, such that sets of different groups cannot be linked."""
    groups, rest = [], np.arange(len(sizes))
    while len(rest) > 1:
        group, rest = [rest[:1]], rest[1:]
        for front in group:
            for i in front:
                apart = np.bitwise_count(profiles[rest] ^ profiles[i]).sum(axis=1, dtype=np.int64)
                close = apart * (100 + percent) <= (sizes[rest] + sizes[i]) * (100 - percent)
                if close.any():
                    group.append(rest[close])
                    rest = rest[~close]
        if len(group) > 1:
            groups.append(np.concatenate(group))
    return groups


def _links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets that connect all that are linked directly or through others."""
    sizes = np.array([len(s) for s in sets])
    flat = np.unique(np.concatenate(sets), return_inverse=True)[1]
    offsets = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    marked = np.zeros(flat.max() + 1, np.int32)
    root = np.arange(len(sets))
    found: list[tuple[int, int]] = []
    reach = 2 * (100 - percent) / 100 + 1e-9

    def distances(pivot: int, rows: np.ndarray) -> np.ndarray:
        """Jaccard distances of ``rows`` to ``pivot``; links found on the way are kept."""
        own = flat[offsets[pivot]:offsets[pivot] + sizes[pivot]]
        marked[own] = 1
        if len(rows) * 4 > len(sets):
            shared = np.add.reduceat(marked[flat], offsets)[rows]
        else:
            shared = np.array([marked[flat[offsets[r]:offsets[r] + sizes[r]]].sum() for r in rows])
        marked[own] = 0
        union = sizes[rows] + sizes[pivot] - shared
        for r in rows[100 * shared >= percent * union].tolist():
            if root[r] != root[pivot]:
                found.append((pivot, r))
                root[root == root[r]] = root[pivot]
        return 1 - shared / union

    def join(rows: np.ndarray) -> None:
        while len(rows) > 1 and (root[rows] != root[rows[0]]).any():
            if len(rows) <= 64:
                first, rows = rows[0], rows[1:]
                apart = rows[root[rows] != root[first]]
                if len(apart):
                    distances(first, apart)
                continue
            pivots = rows[np.linspace(0, len(rows) - 1, 8).astype(int)]
            away = np.stack([distances(p, rows) for p in pivots])
            inside = away <= away.min(axis=0) + reach
            # The pivots have met everyone. Go on without them where the regions do not divide the rest.
            if inside.sum() > 2 * len(rows) or inside.sum(axis=1).max() * 2 > len(rows):
                rows = np.setdiff1d(rows, pivots)
                continue
            for region in inside:
                join(rows[region])
            return

    join(np.arange(len(sets)))
    return found


def link_documents(docs: DataFrame, words: int = 4, percent: int = 85, most_shingles: int = 2_000_000) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest document reachable by links.

    Two documents are linked when their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` percent. Documents with equal sets are joined by
    grouping and take part once. A text without words is linked with nothing; so are null
    texts. Only ``doc_id`` and ``text`` are read. Neighbourhoods of more than
    ``most_shingles`` are split into blocks that are joined pair by pair.
    """
    spark = docs.sparkSession

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # equal sets in one task give their signatures once
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column(1).to_pylist()]
            for a, b in chunks(texts):
                sets = shingle_sets(texts[a:b], words)
                first = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)
                second = np.array([mix(~s).sum(dtype=np.uint64) for s in sets], np.uint64)
                signed = []
                for s, key in zip(sets, first.tolist()):
                    signed.append(np.empty(0, np.uint64) if key in seen else signatures(s, percent))
                    seen.add(key)
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in signed])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(first.view(np.int64)), pa.array(second.view(np.int64)),
                     pa.array([profile(s) for s in sets], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(signed).view(np.int64)))],
                    ["doc_id", "n_shingles", "set_id", "check", "profile", "signatures"])

    schema = ("doc_id bigint, n_shingles bigint, set_id bigint, check bigint, profile binary, "
              "signatures array<bigint>")
    path = new_work_dir(spark, "shingles")
    docs.select("doc_id", "text").mapInArrow(sketch, schema).write.option("compression", "none").parquet(path)
    sketches = spark.read.schema(schema).parquet(path)
    classes = (sketches.where("n_shingles > 0").groupBy("n_shingles", "set_id", "check")
               .agg(F.min("doc_id").alias("first_id"), F.first("profile").alias("profile")))

    # Every set of a neighbourhood is paired with its pivot only.
    pivot = F.min("set_id").over(Window.partitionBy("signature"))
    near = (sketches.select("set_id", F.explode("signatures").alias("signature"))
            .select("set_id", pivot.alias("pivot")).where("set_id != pivot").distinct().checkpoint())
    members = near.union(near.select("pivot", "pivot").distinct()).join(
        classes.select("set_id", "first_id", "n_shingles"), "set_id").select(
        F.col("pivot").alias("region"), "first_id", "n_shingles")
    region = ["region", "i", "j"]

    def by_region(rows: DataFrame) -> DataFrame:
        """Regions sorted together in a task; large ones as pairs of blocks, so that every two members meet."""
        blocks = rows.groupBy("region").agg((F.sum("n_shingles") / most_shingles).cast("int").alias("last_block"))
        return (rows.join(blocks, "region")
                .withColumn("block", F.pmod(F.xxhash64("first_id"), F.col("last_block") + 1).cast("int"))
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("last_block"))))
                .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
                .select(*region, *[c for c in rows.columns if c != "region"]))

    def hopeful(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, 3):
            ids, sizes = table.column("first_id").to_numpy(), table.column("n_shingles").to_numpy()
            low, high = np.minimum.reduceat(sizes, starts[:-1]), np.maximum.reduceat(sizes, starts[:-1])
            number = np.diff(starts)
            # Two sets of very different size cannot be linked.
            open_regions = np.flatnonzero((number > 2) | ((number == 2) & (100 * low >= percent * high)))
            profiles, kept = table.column("profile"), [np.empty((0, 2), np.int64)]
            for a, b in zip(starts[open_regions].tolist(), starts[open_regions + 1].tolist()):
                for group in possible_groups(folded(profiles.slice(a, b - a).to_pylist()), sizes[a:b], percent):
                    own = ids[a:b][group]
                    members = mix(own.view(np.uint64)).sum(dtype=np.uint64).astype(np.int64)
                    kept.append(np.stack([np.full(len(own), members), own], axis=1))
            kept = np.concatenate(kept)
            yield pa.RecordBatch.from_arrays([pa.array(kept[:, 0]), pa.array(kept[:, 1])], ["region", "first_id"])

    def join_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, 1):
            ids, texts = table.column("first_id").to_numpy(), table.column("text")
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
                sets = shingle_sets([t.encode() for t in texts.slice(a, b - a).to_pylist()], words)
                links = np.array(_links(sets, percent), np.int64).reshape(-1, 2)
                if len(links):
                    yield pa.RecordBatch.from_arrays([pa.array(ids[a:b][links[:, 0]]), pa.array(ids[a:b][links[:, 1]])],
                                                     ["a", "b"])

    # A region is named by the members that are left, so equal ones are joined once.
    # Profiles are large, so they join only here, after the blocks are known.
    profiled = by_region(members).join(classes.select("first_id", "profile"), "first_id").select(
        *region, "first_id", "n_shingles", "profile")
    left = profiled.repartition(*region).sortWithinPartitions(*region).mapInArrow(
        hopeful, "region bigint, first_id bigint").distinct().checkpoint()
    texts = docs.select(F.col("doc_id").alias("first_id"), "text")
    links = (left.join(texts, "first_id").select("region", "first_id", "text")
             .repartition("region").sortWithinPartitions("region").mapInArrow(join_regions, "a bigint, b bigint"))
    reached = connected_components(links)
    roots = classes.join(reached, classes["first_id"] == reached["node"], "left").select(
        "set_id", "check", F.coalesce("component", "first_id").alias("component"))
    return sketches.select("doc_id", "n_shingles", "set_id", "check").join(
        roots, ["set_id", "check"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
        .alias("component_id"))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The similarity component of every document."""
    return link_documents(read_documents(spark, tables_dir))


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, the smallest ``doc_id``, of every group of near-duplicates.

    Texts without words are nobody's copies and stay. Rows that share a ``doc_id`` are one document, of
    which all rows or none stay. An empty table stays empty.
    """
    groups = link_documents(docs, words, percent).where("doc_id != component_id").select(F.col("doc_id").alias("_copy"))
    return docs.join(groups, docs["doc_id"] == groups["_copy"], "left_anti")
