"""Secrets in texts, found by regular expressions behind a trigram index.

Each rule's expression tells which runs of three characters every match must hold.  Postings of these trigrams, intersected as the
rule's Boolean query demands, leave few documents on which the expression itself runs.  A rule whose matches need no
certain trigram runs on every text.  All of it is Spark SQL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Kind, expression, the group whose length counts (0: the whole match), and its least length.
BASE_RULES = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
#: A private key up to its END line or, without one, with the headers and lines of base64 that follow.  Line ends may be escaped.
PRIVATE_KEY = (r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
               r"|(?:(?:(?:\s|\\[nr])++[A-Za-z-]++:\x20[^\n\\]*+){0,4}(?:(?:\s|\\[nr])++[A-Za-z0-9+/=]{40,}+)++(?:(?:\s|\\[nr])++[A-Za-z0-9+/=]++(?=\s*$|\x20*[\r\n\\]))?)?)")
#: Formats of well-known credentials, found besides.
MORE_RULES = [
    ("private_key", PRIVATE_KEY, 0, 0),
    ("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 0),
    ("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 0),
    ("cloud_key", r"AIza[A-Za-z0-9_-]{35}", 0, 0),
    ("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 0, 0),
    ("url_login", r"://[^\s:/@]++:[^\s:/@]++@", 0, 0),
]
Rules = list[tuple[str, str, int, int]]


def trigram_query(pattern: str, most: int = 64) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; a match holds all of at least one set.  Empty if some match needs none."""
    def literals(items) -> set[str]:
        """What the items can match, with a zero byte for anything that isn't certain."""
        out = {""}
        for kind, value in items:
            match str(kind):
                case "LITERAL":
                    step = {chr(value).lower()}
                case "IN" if len(value) <= 8 and all(str(x) == "LITERAL" for x, _ in value):
                    step = {chr(x).lower() for _, x in value}
                case "SUBPATTERN":
                    step = literals(value[-1])
                case "BRANCH":
                    step = set().union(*map(literals, value[1]))
                case "MAX_REPEAT" if value[1] == 1:
                    step = literals(value[2]) | {""}
                case "MAX_REPEAT" if value[0] > 0:
                    step = {x + "\0" for x in literals(value[2])}
                case _:
                    step = {"\0"}
            out = {x + y for x in out for y in (step if len(out) * len(step) <= most else {"\0"})}
        return out

    found = [frozenset(x[i:i + 3] for i in range(len(x) - 2) if "\0" not in x[i:i + 3]) for x in literals(re._parser.parse(pattern))]
    return sorted(set(found), key=sorted) if all(found) else []


def _candidates(texts: DataFrame, rules: Rules) -> DataFrame:
    """doc_id, text_key and the kinds of rules whose trigram query the text meets."""
    queries = [(kind, n, len(clause), gram) for kind, pattern, *_ in rules for n, clause in enumerate(trigram_query(pattern)) for gram in sorted(clause)]
    grams = sorted({x[-1] for x in queries})
    postings = (texts.select("doc_id", "text_key", F.lower("text").alias("low"))
                .select("doc_id", "text_key", F.explode(F.array_compact(F.array(*(F.when(F.contains("low", F.lit(g)), F.lit(g)) for g in grams)))).alias("gram")))
    wanted = texts.sparkSession.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(k).alias("kind"), F.lit(n).alias("clause"), F.lit(size).alias("size"), F.lit(g).alias("gram")) for k, n, size, g in queries))))
    return (postings.join(F.broadcast(wanted), "gram").groupBy("doc_id", "text_key", "kind", "clause", "size").agg(F.count_distinct("gram").alias("met"))
            .where("met = size").groupBy("doc_id", "text_key").agg(F.collect_set("kind").alias("kinds")))


def _matches(number: int, rule: tuple[str, str, int, int]) -> Column:
    """The rule's matches in ``text``: rule, turn, characters since the last match, own length, and whether it is long enough."""
    kind, pattern, group, least = rule
    whole = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all("text", F.lit(pattern), F.lit(group)) if group else whole
    cut = F.filter(F.arrays_zip(F.split("text", pattern, -1).alias("gap"), whole.alias("whole"), counted.alias("counted")), lambda x: x["whole"].isNotNull())
    rows = F.transform(cut, lambda x, i: F.struct(F.lit(number).alias("rule"), i.alias("turn"), F.length(x["gap"]).alias("gap"), F.length(x["whole"]).alias("length"),
                                                  (F.length(x["counted"]) >= least).alias("valid")))
    runs = F.array_contains("kinds", kind) if trigram_query(pattern) else F.lit(True)
    return F.when(runs & F.col("text").rlike(pattern), rows)


def find_secrets(docs: DataFrame, rules: Rules | None = None) -> DataFrame:
    """doc_id, text_key and spans of each document: structs of start, rule (number in the list), end and kind, in this order.

    ``docs`` has doc_id and text; other columns are ignored.  Each rule's matches are leftmost and don't overlap; those that are too short
    are dropped afterwards.  Starts and ends count code points, ends are exclusive.  A null text is empty.  Rows that are repeated in full give one row.
    """
    rules = rules or BASE_RULES + MORE_RULES
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"))
    candidates = _candidates(texts, rules).withColumnsRenamed({"doc_id": "own_id", "text_key": "own_key"})
    scanned = texts.join(candidates, texts["doc_id"].eqNullSafe(candidates["own_id"]) & (texts["text_key"] == candidates["own_key"]), "left")
    found = scanned.select("doc_id", "text_key", F.inline_outer(F.flatten(F.array_compact(F.array(*(_matches(n, rule) for n, rule in enumerate(rules))))))).distinct()
    so_far = Window.partitionBy("doc_id", "text_key", "rule").orderBy("turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kinds = F.array(*(F.lit(x[0]) for x in rules))
    placed = found.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far))
    span = F.struct((F.col("end") - F.col("length")).alias("start"), "rule", "end", F.get(kinds, F.col("rule")).alias("kind"))
    return placed.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_list(F.when(F.col("valid"), span))).alias("spans"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda x: x["kind"].isin(*kinds))


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Assigned passwords and tokens, access keys and long hexadecimal strings in each document, and credentials of other formats."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    counts = [F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind, *_ in BASE_RULES]
    base = _of_kinds(*(kind for kind, *_ in BASE_RULES))
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
