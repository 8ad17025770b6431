"""Quality filter for documents: fixed limits, then a decision list learned from labelled documents.

Sequential covering learns one rule at a time.  A rule is a conjunction of thresholds on text statistics; it grows while that
raises its information gain, is pruned on rows it was not grown on, and then takes away the rows that it covers.
The ordered rules become one Spark conditional expression, so scoring a corpus is a plain projection.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"
#: What the rules may look at: shares and means, which do not depend on a text's length.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
}
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return values[self.feature] > self.threshold if self.above else values[self.feature] <= self.threshold

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, the whole input row as ``document``, and the row's ``STATISTICS``, which are zero for a null text.

    n_repeat_words counts the words inside three-word windows that the text holds twice or more.  Window keys are
    sorted next to their positions, so the work stays near the length of the text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = docs.select("doc_id", F.struct("*").alias("document"), text.alias("_text")).withColumn("_words", F.array_remove(F.split("_text", WORD_BREAK), ""))
    windows = words.withColumn("_windows", F.expr(
        "slice(transform(_words, (w, i) -> xxhash64(w, get(_words, i + 1), get(_words, i + 2))), 1, greatest(size(_words) - 2, 0))"))
    ranked = windows.withColumn("_ranked", F.expr(
        "if(size(array_distinct(_windows)) = size(_windows), array(), array_sort(transform(_windows, (w, i) -> struct(w AS w, i AS i))))"))
    places = ranked.withColumn("_places", F.expr(
        "array_sort(transform(filter(_ranked, (x, k) -> x.w <=> get(_ranked, k - 1).w OR x.w <=> get(_ranked, k + 1).w), x -> x.i))"))
    lines = places.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    # Generated columns: a later filter on them then stays above, instead of working out these expressions again.
    return lines.select("doc_id", "document", F.inline(F.array(F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr("aggregate(transform(_places, (p, k) -> least(3, coalesce(get(_places, k + 1) - p, 3))), 0L, (sum, x) -> sum + x)").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals")))))


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, cuts: int = 64) -> Rule:
    """The conjunction that greedily gains most in telling bad rows from good ones."""
    rule, inside = [], np.ones(len(bad), bool)
    while (bad[inside] == 0).any() and len(rule) < 4:
        share, best = bad[inside].mean(), (0.0, None)
        for name, column in values.items():
            levels = np.unique(np.quantile(column[inside], np.linspace(0, 1, cuts)))
            for cut in (levels[1:] + levels[:-1]) / 2:
                for above in (True, False):
                    held = inside & ((column > cut) == above)
                    if hits := bad[held].sum():
                        best = max(best, (hits * np.log2(hits / held.sum() / share), Condition(name, above, round(float(cut), 4))), key=lambda x: x[0])
        if best[1] is None or best[0] < 1:
            break
        rule.append(best[1])
        inside &= best[1].holds(values)
    return tuple(rule)


def _worth(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray) -> float:
    held = reduce(np.logical_and, (c.holds(values) for c in rule), np.ones(len(bad), bool))
    return (2 * bad[held].sum() - held.sum()) / max(1, held.sum())


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, least: float = 0.8) -> list[Rule]:
    """Rules that recognise bad rows, in the order in which to try them.

    Two thirds of the rows grow rules, the others prune them.  Learning ends with the first rule whose worth (bad less
    good rows, as a share of the rows covered) on the pruning rows falls below ``least``.
    """
    rules: list[Rule] = []
    prune = np.arange(len(bad)) % 3 == 2
    left = np.ones(len(bad), bool)
    while bad[left & ~prune].any() and len(rules) < 32:
        own, other = left & ~prune, left & prune
        grown = _grow({k: v[own] for k, v in values.items()}, bad[own])
        tried = [grown[:n] for n in range(1, len(grown) + 1)]
        rest = {k: v[other] for k, v in values.items()}
        rule = max(tried, key=lambda r: _worth(r, rest, bad[other]), default=())
        if not rule or _worth(rule, rest, bad[other]) < least:
            break
        rules.append(rule)
        left &= ~reduce(np.logical_and, (c.holds(values) for c in rule))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True for rows to keep: those that no rule covers."""
    out = F.lit(True)
    for rule in reversed(rules):
        out = F.when(reduce(Column.__and__, (c.column() for c in rule)), F.lit(False)).otherwise(out)
    return out


def fit(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> list[Rule]:
    """Rules learned from at most ``sample`` labelled documents, chosen by a hash of their id; quality 0 is bad.

    The bound keeps what is learned from, and what reaches Spark's driver, at a fixed size.
    """
    chosen = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (with_statistics(docs.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")).join(F.broadcast(chosen), "doc_id")
            .orderBy(F.xxhash64("doc_id"), *STATISTICS).select("quality", *(F.expr(x).alias(k) for k, x in FEATURES.items())).collect())
    return learn_rules({k: np.array([r[k] for r in rows], float) for k in FEATURES}, np.array([r["quality"] == 0 for r in rows], int))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict for each document.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (1 good, 0 bad).  Returns doc_id, document (the input row, with all its columns),
    ``STATISTICS``, base_failed (fewer than 50 words, or more than half of them in repeated windows) and
    kept (false if base_failed, else what the learned rules say).  One row for each input row, repeated ones too.  A null text fails.
    Without labels nothing but the fixed limits decides.
    """
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return (with_statistics(docs).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & verdict(fit(docs, labels))))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    judged = judge(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
