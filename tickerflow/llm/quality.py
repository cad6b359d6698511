"""Quality rules: a table of thresholds compiled into one projection over each text.

The measures are built-in column expressions; no user function runs. Each text
is measured whole, and the thresholds apply per document, so the work is one
pass over the table without any shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.columns import let, read_documents, words

# The most frequent function words by language.
STOP_WORDS = {
    "en": "the of and to in a is that it was for on with as be at by this from or are an have not",
    "de": "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch",
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur",
    "es": "el los las y del se por con para su al lo como más o pero sus",
}
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """Keep a document only while ``least <= measure <= most``; ``None`` leaves a side open."""

    measure: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("n_words", least=50),
    Rule("repeat_share", most=0.5),
    Rule("word_length", least=2, most=14),
    Rule("symbol_share", most=0.1),
    Rule("stop_share", least=0.04),
    Rule("dup_line_share", most=0.3),
)


def _repeated_words(word_list: Column, size: int = 3) -> Column:
    """How many words lie in a window of ``size`` words that occurs twice or more in the text.

    Each window becomes one number, the upper bits of its hash and its position,
    so that sorting makes equal windows neighbours. The few windows found that
    way are compared again by their whole hash, and the covered words are
    counted from their positions. The work stays at n log n for any text.
    """
    bits = 31  # no array is longer
    position = F.lit((1 << bits) - 1).cast("long")

    def window_hashes(w: Column) -> Column:
        return let(F.transform(w, lambda x: F.xxhash64(x)), lambda h: F.transform(
            F.slice(h, 1, F.size(h) - size + 1),
            lambda first, i: F.xxhash64(first, *[F.get(h, i + k) for k in range(1, size)])))

    def with_twin(ordered: Column, same: Callable[[Column, Column], Column]) -> Column:
        return let(ordered, lambda o: F.filter(
            o, lambda x, k: same(x, F.get(o, k - 1)) | same(x, F.get(o, k + 1))))

    def covered(h: Column) -> Column:
        packed = F.sort_array(F.transform(h, lambda x, i: x.bitwiseOR(position) - position + i))
        likely = with_twin(packed, lambda x, y: F.shiftright(x.bitwiseXOR(y), bits) == 0)
        whole = F.sort_array(F.transform(likely, lambda x: let(
            x.bitwiseAND(position).cast("int"), lambda i: F.struct(F.get(h, i).alias("h"), i.alias("i")))))
        starts = F.sort_array(F.transform(with_twin(whole, lambda x, y: x["h"] == y["h"]), lambda x: x["i"]))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda i, k: F.least(F.lit(size), F.coalesce(F.get(s, k + 1) - i, F.lit(size)))),
            F.lit(0), lambda total, step: total + step))

    return F.when(F.size(word_list) < size, F.lit(0)).otherwise(let(window_hashes(word_list), covered))


def measures(text: Column) -> Column:
    """A struct of the counts that the rules compare; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))

    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, " \t\x0b\x0c\r", "") != "")

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            let(lines, lambda x: F.length(F.array_join(x, "")) - F.length(F.array_join(F.array_distinct(x), "")))
            .alias("dup_line_chars"),
            F.length(F.array_join(lines, "")).alias("line_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(*dict.fromkeys(" ".join(STOP_WORDS.values()).split())))).alias("n_stop_words"))

    return let(words(text), of_words)


def _ratios(m: Column, listed: Column) -> dict[str, Column]:
    """What the rules compare; repeated lines weigh by their characters, so a short one does not spoil a text.

    The share of stop words is null where none are ``listed`` for the language.
    """
    count = F.greatest(m["n_words"], F.lit(1))
    return {"n_words": m["n_words"], "repeat_share": m["n_repeat_words"] / count,
            "word_length": m["word_chars"] / count, "symbol_share": m["n_symbols"] / count,
            "stop_share": F.when(listed, m["n_stop_words"] / count),
            "dup_line_share": m["dup_line_chars"] / F.greatest(m["line_chars"], F.lit(1))}


def verdict(m: Column, listed: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The names of the rules that a measured document breaks, in table order; a null measure breaks none."""
    values = _ratios(m, listed)
    checks = []
    for rule in rules:
        value = values[rule.measure]
        broken = F.lit(False)
        if rule.least is not None:
            broken = broken | (value < rule.least)
        if rule.most is not None:
            broken = broken | (value > rule.most)
        checks.append(F.when(broken, F.lit(rule.measure)))
    return F.filter(F.array(*checks), lambda name: name.isNotNull())


def _listed(docs: DataFrame) -> Column:
    """Whether there are stop words for a document's language; true where the language is not known."""
    return F.coalesce(docs["lang"].isin(*STOP_WORDS), F.lit(True)) if "lang" in docs.columns else F.lit(True)


def measured(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with a ``quality`` struct: the counts and the names of the broken rules.

    A null or empty text has no words and breaks the length rule. Equal rows
    get equal results, an empty table gives an empty one, and a column that is
    already named ``quality`` is replaced.
    """
    return docs.withColumn("quality", let(measures(docs["text"]), lambda m: F.struct(
        m.alias("counts"), verdict(m, _listed(docs), rules).alias("broken"))))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document, kept or not."""
    docs = measured(read_documents(spark, tables_dir).select("doc_id", "text", "lang")).select("doc_id", "quality")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (docs.select("doc_id", *[F.col(f"quality.counts.{c}").alias(c) for c in counts],
                        F.col("quality.broken").alias("broken_rules"))
            .select("doc_id", *counts, base.alias("base_failed"),
                    (~base & (F.size("broken_rules") == 0)).alias("kept"), "broken_rules"))


def keep_good_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that break no rule, with all their columns unchanged, whatever these are called.

    Null and empty texts go, repeated rows are judged alike, and an empty table stays empty.
    """
    return docs.where(F.size(let(measures(docs["text"]), lambda m: verdict(m, _listed(docs), rules))) == 0)
