"""Masked pseudo-likelihood: how well every word of a text can be guessed from both sides.

A small network reads the words around a place and predicts the class of the word there:
a frequent word is a class of its own, all others share some. It is trained in the tasks
on every place of the corpus and its weights are averaged on the cluster. The word within
its class follows from how often the whole corpus has it, so the vocabulary grows with the
corpus. A document's score is the sum of the log-probabilities of its own words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.columns import read_documents
from tickerflow.llm.hashing import word_hashes
from tickerflow.llm.tokens import chunks
from tickerflow.session import work_root

FREQUENT, SHARED = 192, 64
SIZE = FREQUENT + SHARED + 1  # the last class stands for places outside the text
AROUND = (-2, -1, 1, 2)
HIDDEN = 32
TINY = np.float32(1e-30)
SHAPES = {"inputs": (len(AROUND), SIZE, HIDDEN), "hidden_bias": (HIDDEN,), "outputs": (HIDDEN, SIZE), "bias": (SIZE,)}
# This many of the most frequent words are looked up in the tasks; only the others are joined with their counts.
COMMON = 30_000
# Above this many distinct words the join shuffles instead of sending them to every executor.
MOST_BROADCAST = 1_000_000


def word_counts(docs: DataFrame) -> DataFrame:
    """How often the corpus has each of its words, by the word's hash."""
    work_root(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column(0).to_pylist()]
            for a, b in chunks(texts):
                words, n = np.unique(word_hashes(texts[a:b])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return (docs.select("text").mapInArrow(count, "word bigint, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).checkpoint())


def frequent_words(counts: DataFrame) -> np.ndarray:
    """Hashes of the FREQUENT most frequent words, sorted."""
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    return np.sort(np.array([r["word"] for r in top], np.int64).view(np.uint64))


def classes(words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Class numbers of words; those that are not frequent share SHARED classes by hash."""
    out = (FREQUENT + words % np.uint64(SHARED)).astype(np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
        out = np.where(frequent[at] == words, at, out)
    return out


def common_words(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the COMMON most frequent words, sorted, and the logarithms of their counts."""
    top = counts.orderBy(F.desc("n"), "word").limit(COMMON).toPandas()
    words = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return words[order], np.log(top["n"].to_numpy(np.float64))[order]


def class_sizes(counts: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """How many places of the corpus each class has, with one more for a word not seen yet; 1 for frequent words."""
    rare = counts.where(~F.col("word").isin(frequent.view(np.int64).tolist()))
    sums = rare.groupBy(F.pmod("word", F.lit(SHARED)).alias("shared")).agg(F.sum("n").alias("n")).collect()
    out = np.ones(SIZE)
    for r in sums:
        out[FREQUENT + r["shared"]] += r["n"]
    return out


def windows(token: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The classes around every place, without the one there."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    token = token.astype(np.int16)  # sorts faster
    out = np.full((len(AROUND), len(token)), SIZE - 1, np.int16)
    for row, step in zip(out, AROUND):
        here = slice(max(0, -step), len(token) - max(0, step))
        there = slice(max(0, step), len(token) + min(0, step))
        row[here] = np.where(owner[here] == owner[there], token[there], SIZE - 1)
    return out


def forward(model: dict[str, np.ndarray], around: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hidden values and scores of all classes for every window, none above zero.

    The scores are written to ``room``, which has a row for each window or more: new memory for every call costs
    more than the sums.
    """
    hidden = np.tanh(sum(model["inputs"][k][row] for k, row in enumerate(around)) + model["hidden_bias"])
    out = np.matmul(hidden, model["outputs"], out=room[:len(hidden)])
    out += model["bias"]
    out -= out.max()
    return hidden, out


def log_probabilities(model: dict[str, np.ndarray], around: np.ndarray, token: np.ndarray, batch: int = 256) -> np.ndarray:
    """How likely the class at every place is, given the classes around it."""
    logs, room = np.zeros(len(token)), np.empty((batch, SIZE), np.float32)
    for c in range(0, len(token), batch):
        out = forward(model, around[:, c:c + batch], room)[1]
        own = out[np.arange(len(out)), token[c:c + batch]]
        logs[c:c + batch] = own - np.log(np.exp(out, out=out).sum(axis=1) + TINY)
    return logs


def step(model: dict[str, np.ndarray], around: np.ndarray, token: np.ndarray, rate: float, batch: int = 256) -> None:
    """Gradient steps on some places, in place: one per ``batch`` for the outputs, one at the end for the inputs."""
    back, room = np.empty((len(token), HIDDEN), np.float32), np.empty((batch, SIZE), np.float32)
    for c in range(0, len(token), batch):
        own = token[c:c + batch]
        hidden, error = forward(model, around[:, c:c + batch], room)
        np.exp(error, out=error)
        error *= (1 / ((error.sum(axis=1, keepdims=True) + TINY) * len(own)))
        error[np.arange(len(own)), own] -= np.float32(1 / len(own))
        back[c:c + batch] = (error @ model["outputs"].T) * (1 - hidden ** 2)
        model["outputs"] -= rate * (error.T @ hidden).T
        model["bias"] -= rate * error.sum(axis=0)
        model["hidden_bias"] -= rate * back[c:c + batch].sum(axis=0)
    for weights, row in zip(model["inputs"], around):
        order = np.argsort(row, kind="stable")
        starts = np.flatnonzero(np.diff(row[order], prepend=-1))
        weights[row[order[starts]]] -= rate * np.add.reduceat(back[order], starts)


def new_model() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(0)
    return {k: (rng.normal(0, 0.1, s) if len(s) > 1 else np.zeros(s)).astype(np.float32) for k, s in SHAPES.items()}


def train(docs: DataFrame, frequent: np.ndarray, rounds: int = 2, rate: float = 1.0) -> dict:
    """Trains once on every place of the corpus, and averages the tasks' weights after each round.

    Each round takes every ``rounds``-th place, from another start. Weights are summed on the cluster, so the driver receives one model whatever the
    number of tasks. Without any word, the untrained model comes back.
    """
    model = new_model()
    for turn in range(rounds):
        start = docs.sparkSession.sparkContext.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen = {k: v.copy() for k, v in start.value.items()}, 0
            for batch in batches:
                texts = [(t or "").encode() for t in batch.column(0).to_pylist()]
                for a, b in chunks(texts):
                    words, first = word_hashes(texts[a:b])
                    token = classes(words, frequent)
                    around = windows(token, first)[:, turn::rounds]
                    token = token[turn::rounds]
                    for c in range(0, len(token), 4096):
                        step(own, around[:, c:c + 4096], token[c:c + 4096], rate)
                    seen += len(token)
            if seen:
                flat = np.concatenate([own[k].ravel() for k in SHAPES]).astype(np.float64) * seen
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(flat) + 1)), pa.array(np.append(flat, seen))], ["place", "value"])

        sums = (docs.select("text").mapInArrow(learn, "place bigint, value double")
                .groupBy("place").agg(F.sum("value").alias("value")).toPandas().sort_values("place")["value"].to_numpy())
        if len(sums):
            flat, at, model = (sums[:-1] / sums[-1]).astype(np.float32), 0, {}
            for k, shape in SHAPES.items():
                model[k] = flat[at:at + int(np.prod(shape))].reshape(shape)
                at += int(np.prod(shape))
    return model


def score(docs: DataFrame, counts: DataFrame, frequent: np.ndarray, model: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``n_tokens``, the summed ``log_likelihood`` and its mean per token for every document.

    A word's probability is that of its class times its share of the class in ``counts``;
    a word that is missing there counts as the one unseen word of its class. A text without
    words has the sum 0 and a null mean; equal texts score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (frequent, model, np.log(class_sizes(counts, frequent)), *common_words(counts)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, net, log_sizes, common, log_counts = shared.value
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column(2).to_pylist()]
            for a, b in chunks(texts):
                words, first = word_hashes(texts[a:b])
                token = classes(words, known)
                logs = log_probabilities(net, windows(token, first), token) - log_sizes[token]
                rare = token >= FREQUENT
                if len(common):
                    at = np.minimum(np.searchsorted(common, words), len(common) - 1)
                    found = rare & (common[at] == words)
                    logs[found] += log_counts[at[found]]
                    rare &= ~found
                sums = np.append(0, np.cumsum(logs))
                borders = np.append(0, np.cumsum(rare))[first].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a), pa.array(np.diff(first), pa.int64()),
                     pa.array(sums[first[1:]] - sums[first[:-1]]),
                     pa.ListArray.from_arrays(pa.array(borders), pa.array(words[rare].view(np.int64)))],
                    ["row", "doc_id", "n_tokens", "of_classes", "words"])

    if counts.count() <= MOST_BROADCAST:
        counts = F.broadcast(counts)
    judged = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        judge, "row bigint, doc_id bigint, n_tokens bigint, of_classes double, words array<bigint>")
    scored = (judged.select("row", "doc_id", "n_tokens", "of_classes", F.explode_outer("words").alias("word"))
              .join(counts, "word", "left").groupBy("row", "doc_id", "n_tokens", "of_classes")
              .agg(F.coalesce(F.sum(F.log("n")), F.lit(0.0)).alias("of_words")))
    return scored.select("doc_id", "n_tokens", (F.col("of_classes") + F.col("of_words")).alias("log_likelihood")).withColumn(
        "mean_log_likelihood", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens")))


def likelihood_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores all documents with a network trained on all of them."""
    docs = read_documents(spark, tables_dir)
    counts = word_counts(docs)
    frequent = frequent_words(counts)
    return score(docs, counts, frequent, train(docs, frequent))
