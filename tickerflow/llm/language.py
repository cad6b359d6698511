"""Language identification with one interpolated Kneser-Ney character model per language.

The models share sorted arrays of n-gram keys with a column of log-probabilities per
language, so one lookup scores a character under all of them. The language with the
lowest cross-entropy per character wins; a text that its own language explains far
worse than it explained the training texts is marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.columns import read_documents
from tickerflow.llm.tokens import chunks

BITS, ORDER = 12, 4
LEAST_TO_SPARE = 50  # texts
DISCOUNT = 0.75
_LETTERS = np.array([chr(c).isalpha() for c in range(0x10000)] + [False])


def letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of the texts as code points, with one space for all between words, and their text's index."""
    joined = [t.lower() for t in texts]
    codes = np.frombuffer("".join(joined).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in joined])
    codes = np.where(_LETTERS[np.minimum(codes, 0x10000)], codes, 32)
    first = np.ones(len(codes), bool)
    first[1:] = owner[1:] != owner[:-1]
    keep = codes != 32
    keep[1:] |= (codes[:-1] != 32) & ~first[1:]
    return codes[keep], owner[keep]


def grams(symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The key of the ORDER symbols that end at each place; symbols before a text's start count as spaces."""
    keys = symbols.astype(np.uint64)
    for back in range(1, ORDER):
        earlier = np.ones(len(symbols), np.uint64)
        earlier[back:] = np.where(owner[back:] == owner[:-back], symbols[:-back], 1)
        keys |= earlier << np.uint64(BITS * back)
    return keys


@dataclass
class Models:
    """Languages, their alphabet, and per order the sorted keys with log-probabilities and back-off weights."""

    languages: list[str]
    alphabet: np.ndarray
    keys: list[np.ndarray] = field(default_factory=list)
    logs: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    backoff: list[np.ndarray] = field(default_factory=list)
    worst: np.ndarray | None = None

    def symbols(self, codes: np.ndarray) -> np.ndarray:
        """Codes as alphabet indexes from 1, which is the space; 0 is any letter outside the alphabet."""
        at = np.minimum(np.searchsorted(self.alphabet, codes), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == codes, at + 1, 0).astype(np.uint64)

    def log_probability(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Natural log-probability of each key's last symbol after the others, one column per language."""
        if order == 0:
            return np.full((len(keys), len(self.languages)), -np.log(len(self.alphabet) + 1), np.float32)
        known = self.keys[order - 1]
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        out = self.logs[order - 1][at]
        miss = np.flatnonzero(known[at] != keys)
        if len(miss):
            rest = keys[miss]
            context, own = rest >> np.uint64(BITS), self.contexts[order - 1]
            c = np.minimum(np.searchsorted(own, context), len(own) - 1)
            weight = np.where((own[c] == context)[:, None], self.backoff[order - 1][c], 0)
            out[miss] = weight + self.log_probability(rest & np.uint64((1 << BITS * (order - 1)) - 1), order - 1)
        return out

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of every text under every model, and the characters counted."""
        codes, owner = letters(texts)
        n = np.bincount(owner, minlength=len(texts))
        total = np.zeros((len(texts), len(self.languages)))
        for a in range(0, len(codes), 1 << 18):
            lead = max(0, a - ORDER + 1)
            part, own = self.symbols(codes[lead:a + (1 << 18)]), owner[lead:a + (1 << 18)]
            logs = self.log_probability(grams(part, own)[a - lead:])
            own = own[a - lead:]
            starts = np.flatnonzero(np.diff(own, prepend=-1))
            total[own[starts]] += np.add.reduceat(logs, starts, axis=0, dtype=np.float64)
        return -total / np.maximum(n, 1)[:, None], n


def fit(counts: pd.DataFrame, alphabet: np.ndarray) -> Models:
    """Kneser-Ney models from a table of ``lang``, ``gram`` and its count ``n``."""
    models = Models(sorted(counts["lang"].unique()), alphabet)
    tables = [[(np.empty(0, np.uint64), np.empty(0))] * len(models.languages) for _ in range(ORDER + 1)]
    for i, lang in enumerate(models.languages):
        own = counts[counts["lang"] == lang].sort_values("gram")
        keys, n = own["gram"].to_numpy().astype(np.uint64), own["n"].to_numpy().astype(float)
        for order in range(ORDER, 0, -1):
            tables[order][i] = (keys, n)
            # Lower orders count the different symbols seen before an n-gram.
            keys, n = np.unique(keys & np.uint64((1 << BITS * (order - 1)) - 1), return_counts=True)
    for order in range(1, ORDER + 1):
        keys = np.unique(np.concatenate([t[0] for t in tables[order]]))
        contexts = np.unique(keys >> np.uint64(BITS))
        place = np.searchsorted(contexts, keys >> np.uint64(BITS))
        below = np.exp(models.log_probability(keys & np.uint64((1 << BITS * (order - 1)) - 1), order - 1))
        logs, backoff = np.empty_like(below), np.zeros((len(contexts), len(models.languages)), np.float32)
        for i, (own, n) in enumerate(tables[order]):
            seen = np.zeros(len(keys))
            seen[np.searchsorted(keys, own)] = n
            total = np.bincount(place, seen, len(contexts))
            types = np.bincount(place, seen > 0, len(contexts))
            weight = np.where(total > 0, DISCOUNT * types / np.maximum(total, 1), 1)
            share = np.maximum(seen - DISCOUNT, 0) / np.maximum(total, 1)[place]
            logs[:, i] = np.log(share + weight[place] * below[:, i])
            backoff[:, i] = np.log(weight)
        models.keys.append(keys)
        models.logs.append(logs.astype(np.float32))
        models.contexts.append(contexts)
        models.backoff.append(backoff)
    return models


def train(labelled: DataFrame, texts_per_language: int = 500) -> Models | None:
    """Fits the models on a sample of about ``texts_per_language`` whole texts of every language.

    The sample is chosen by a hash of ``doc_id``. N-grams are counted in the tasks and
    summed before they reach the driver. A fifth of a language's sample is not learnt from, but shows how well
    its model explains new texts, and so where to reject; with few texts, nothing is rejected. Characters beyond the 4094 most frequent of the
    sample are one symbol. Returns None if no row has a label and a text.
    """
    usable = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    share = usable.groupBy("lang").agg((F.lit(float(texts_per_language)) / F.count("*")).alias("share"),
                                             (F.count("*") >= LEAST_TO_SPARE).alias("many"))
    chance = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    sample = usable.join(F.broadcast(share), "lang").where(chance < F.col("share")).select(
        "lang", "text", (F.col("many") & (F.pmod(F.xxhash64("doc_id", F.lit(8)), F.lit(5)) == 0)).alias("new"))

    def characters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            codes, n = np.unique(letters(pdf["text"].tolist())[0], return_counts=True)
            yield pd.DataFrame({"code": codes.astype(np.int64), "n": n})

    frequent = (sample.select("text").mapInPandas(characters, "code long, n long").groupBy("code")
                .agg(F.sum("n").alias("n")).where("code != 32").orderBy(F.desc("n"), "code").limit((1 << BITS) - 2))
    alphabet = np.array([32, *sorted(r["code"] for r in frequent.collect())], np.uint32)
    if len(alphabet) == 1:
        return None
    plain = Models([], alphabet)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for lang, own in pdf.groupby("lang"):
                codes, owner = letters(own["text"].tolist())
                keys, n = np.unique(grams(plain.symbols(codes), owner), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": keys.astype(np.int64), "n": n})

    counts = (sample.where("not new").mapInPandas(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    models = fit(counts, alphabet)

    def explained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            entropy, _ = models.entropies(pdf["text"].tolist())
            own = pdf["lang"].map({x: i for i, x in enumerate(models.languages)}).to_numpy()
            yield pd.DataFrame({"lang": pdf["lang"], "entropy": entropy[np.arange(len(pdf)), own]})

    known = F.col("lang").isin(models.languages)
    worst = dict(sample.where(known & F.col("new")).mapInPandas(explained, "lang string, entropy double").groupBy("lang")
                 .agg((F.avg("entropy") + 4 * F.coalesce(F.stddev_pop("entropy"), F.lit(0.0)))).collect())
    models.worst = np.array([worst.get(x, np.inf) for x in models.languages])
    return models


def identify(docs: DataFrame, models: Models | None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` from 0 to 1, and ``accepted`` for every document.

    A text that is null or has no letter is ``und`` with score 0, as is every text if
    there are no models. Only ``text`` is used to predict.
    """
    schema = "doc_id bigint, lang_pred string, score double, accepted boolean"
    if models is None:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(False).alias("accepted"))
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for a, b in chunks(texts):
                entropy, n = m.entropies(texts[a:b])
                named = np.array([any(map(str.isalpha, t[:200])) or any(map(str.isalpha, t)) for t in texts[a:b]])
                best = entropy.argmin(axis=1)
                low = entropy.min(axis=1)
                apart = (entropy - low[:, None]) * np.minimum(n, 100)[:, None]
                score = np.where(named, 1 / np.exp(-apart).sum(axis=1), 0)
                names = [m.languages[i] if ok else "und" for i, ok in zip(best, named)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(names, pa.string()), pa.array(score),
                     pa.array(named & (low <= m.worst[best]))], ["doc_id", "lang_pred", "score", "accepted"])

    return docs.select("doc_id", "text").mapInArrow(predict, schema)


def held_out(doc_id: Column) -> Column:
    """The third of the documents that no model may learn from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; models learn from two thirds of the labelled ones."""
    docs = read_documents(spark, tables_dir)
    models = train(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, models).select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                                         "lang_pred", "score", "accepted")
