"""Security dimensions and security-level return series shared by fund and account jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscope.functions.columns import div
from fundscope.operators.asof import asof_join
from fundscope.sources.derived import stored
from fundscope.sources.tables import Tables, trimmed

INDUSTRY_STANDARDS = ["sw", "zjh", "zz"]


def _latest_revision(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row with the latest updated_at; ties go to the smallest label."""
    w = Window.partitionBy(*keys).orderBy(F.col("updated_at").desc(), F.col("label").asc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def industry_dimension_frame(t: Tables) -> DataFrame:
    c = (t.raw("security_classes")
         .where(F.col("standard").isin(INDUSTRY_STANDARDS) & F.col("cancel_date").isNull())
         .withColumn("label", trimmed("label")))
    c = _latest_revision(c, ["code", "standard", "effective_date"])
    w = Window.partitionBy("code", "standard").orderBy("effective_date")
    dim = c.select("code", "standard", F.col("effective_date").alias("valid_from"),
                   F.lead("effective_date").over(w).alias("valid_to"), "label",
                   F.substring("level_code", 1, 2).alias("level1"))
    stocks = (t.securities().where(F.col("category") == "stock").groupBy("code")
              .agg(F.max((F.col("market") == "HK").cast("int")).alias("hk")))
    wanted = stocks.withColumn("standard", F.explode(F.array(*[F.lit(s) for s in INDUSTRY_STANDARDS])))
    missing = wanted.join(dim.select("code", "standard").distinct(), ["code", "standard"], "left_anti")
    filler = missing.select(
        "code", "standard", F.lit(None).cast("date").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
        F.when(F.col("hk") == 1, "unclassified_hk").otherwise("unclassified").alias("label"),
        F.lit(None).cast("string").alias("level1"))
    return dim.unionByName(filler)


def industry_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One dated industry dimension per security and standard (revisions resolved, withdrawn rows dropped)."""
    return industry_dimension_frame(Tables(spark, root))


def label_on_date(rows: DataFrame, dim: DataFrame, standards: list[str] | None = None,
                  code: str = "code", date: str = "date") -> DataFrame:
    """Attach (standard, industry label) on each row's date, one output row per row and standard.

    Equi-join on the code with the interval as a residual condition; the
    dimension holds a handful of intervals per code.  Unmatched rows get 'other'.
    """
    standards = standards or INDUSTRY_STANDARDS
    d = dim.where(F.col("standard").isin(standards)).select(
        F.col("code").alias("_dc"), F.col("standard").alias("_ds"), "valid_from", "valid_to",
        F.col("label").alias("_label"))
    r = rows.withColumn("standard", F.explode(F.array(*[F.lit(s) for s in standards])))
    cond = ((r[code] == d["_dc"]) & (r["standard"] == d["_ds"])
            & (d["valid_from"].isNull() | (d["valid_from"] <= r[date]))
            & (d["valid_to"].isNull() | (r[date] < d["valid_to"])))
    j = r.join(d, cond, "left")
    return j.withColumn("label", F.coalesce(F.col("_label"), F.lit("other"))).drop(
        "_dc", "_ds", "valid_from", "valid_to", "_label")


def ratings_frame(t: Tables) -> DataFrame:
    """(code, effective_date, rating): current credit ratings, one per code and effective date."""
    c = (t.raw("security_classes")
         .where((F.col("standard") == "rating") & F.col("cancel_date").isNull())
         .withColumn("label", F.upper(trimmed("label"))))
    c = _latest_revision(c, ["code", "effective_date"])
    return c.select("code", "effective_date", F.col("label").alias("rating"))


def rating_periods(t: Tables) -> DataFrame:
    """(code, valid_from, valid_to, rating): each rating until the next one; the first also holds before its date."""
    w = Window.partitionBy("code").orderBy("effective_date")
    return ratings_frame(t).select("code", F.when(F.lag("code").over(w).isNotNull(), F.col("effective_date")).alias("valid_from"),
                                   F.lead("effective_date").over(w).alias("valid_to"), "rating")


def attach_rating(rows: DataFrame, t: Tables, code: str = "code", date: str = "date") -> DataFrame:
    """Rating in force on each row's date: latest effective date <= date, else the earliest later, else UNRATED.

    Rows are mapped through their distinct (code, date) pairs so that the as-of
    step works on pairs, not on every holding row.
    """
    pairs = rows.select(F.col(code).alias("code"), F.col(date).alias("date")).distinct()
    r = asof_join(pairs, ratings_frame(t), ["code"], "date", "effective_date", ["rating"], fallback_next=True)
    r = r.select("code", "date", F.coalesce("rating", F.lit("UNRATED")).alias("rating"),
                 F.col("asof_date").alias("effective_date"))
    return rows.join(r.withColumnRenamed("code", code).withColumnRenamed("date", date), [code, date], "left")


def rating_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Credit rating in force for every held bond on every holding date (sheets and accounts)."""
    t = Tables(spark, root)
    v = t.valuation().where((F.col("level1") == "1103") & F.col("code").isNotNull()).select("code", "date")
    p = t.positions().where(F.col("asset_class") == "bond").select("code", "date")
    pairs = v.unionByName(p).distinct()
    r = asof_join(pairs, ratings_frame(t), ["code"], "date", "effective_date", ["rating"], fallback_next=True)
    return r.select("code", "date", F.coalesce("rating", F.lit("UNRATED")).alias("rating"),
                    F.col("asof_date").alias("effective_date"))


def security_returns_frame(t: Tables) -> DataFrame:
    q = t.quotes("exch").where(F.col("close").isNotNull() & F.col("prev_close").isNotNull()
                               & (F.col("prev_close") != 0))
    ratio = F.col("close") / F.col("prev_close")
    return q.select("code", "date", (ratio - 1).alias("ret"), F.when(ratio > 0, F.log(ratio)).alias("log_ret"))


def security_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily simple and log returns of quoted non-bond securities and indices from exchange closes."""
    return security_returns_frame(Tables(spark, root))


def bond_coupon_return_frame(t: Tables) -> DataFrame:
    bonds = t.securities().where(F.col("category") == "bond").select("code").distinct()
    q = (t.bond_quotes().join(bonds, "code", "left_semi")
         .where(F.col("close").isNotNull() & F.col("accrued").isNotNull()))
    w = Window.partitionBy("code").orderBy("date")
    pa, pc = F.lag("accrued").over(w), F.lag("close").over(w)
    q = q.withColumn("pa", pa).withColumn("pc", pc)
    coupon = F.when(F.col("accrued") < F.col("pa"), F.col("pa")).otherwise(F.lit(0.0))
    return (q.where(F.col("pc").isNotNull())
            .select("code", "date", (div(F.col("close") + coupon, F.col("pc")) - 1).alias("r")))


def bond_coupon_return(spark: SparkSession, root: str) -> DataFrame:
    """Daily bond return from full prices, adding back accrued interest paid out on coupon dates."""
    return bond_coupon_return_frame(Tables(spark, root))


def code_return(t: Tables) -> DataFrame:
    """(code, date, ret): exchange return, else the bond's coupon-adjusted return (stored once per quotes version)."""
    def build() -> DataFrame:
        s = security_returns_frame(t).select("code", "date", F.col("ret").alias("_s"))
        b = bond_coupon_return_frame(t).select("code", "date", F.col("r").alias("_b"))
        return s.join(b, ["code", "date"], "full").select("code", "date", F.coalesce("_s", "_b").alias("ret"))
    return stored(t.spark, t.root, "code_return", ["daily_quotes", "securities"], build)


def first_non_null(*cols: Column) -> Column:
    return F.coalesce(*cols)


# Reference SQL (DuckDB, tables registered as views under their names).
SECURITY_RETURNS_SQL = """
SELECT DISTINCT code, date, close / prev_close - 1 AS ret,
       CASE WHEN close / prev_close > 0 THEN ln(close / prev_close) END AS log_ret
FROM daily_quotes
WHERE feed = 'exch' AND close IS NOT NULL AND prev_close IS NOT NULL AND prev_close <> 0
"""

INDUSTRY_DIMENSION_SQL = """
WITH c AS (
  SELECT code, standard, effective_date, trim(label) AS label, level_code,
         row_number() OVER (PARTITION BY code, standard, effective_date ORDER BY updated_at DESC, trim(label)) AS rn
  FROM security_classes WHERE standard IN ('sw', 'zjh', 'zz') AND cancel_date IS NULL),
d AS (
  SELECT code, standard, effective_date AS valid_from,
         lead(effective_date) OVER (PARTITION BY code, standard ORDER BY effective_date) AS valid_to,
         label, substr(level_code, 1, 2) AS level1
  FROM c WHERE rn = 1),
s AS (SELECT code, max(CASE WHEN market = 'HK' THEN 1 ELSE 0 END) AS hk
      FROM (SELECT DISTINCT * FROM securities) WHERE category = 'stock' GROUP BY code),
m AS (SELECT s.code, st.standard, s.hk FROM s CROSS JOIN (VALUES ('sw'), ('zjh'), ('zz')) st(standard)
      WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.code = s.code AND d.standard = st.standard))
SELECT * FROM d
UNION ALL
SELECT code, standard, NULL, NULL, CASE WHEN hk = 1 THEN 'unclassified_hk' ELSE 'unclassified' END, NULL FROM m
"""

BOND_COUPON_RETURN_SQL = """
WITH q AS (SELECT DISTINCT * FROM daily_quotes WHERE feed IN ('cb', 'cs')),
pick AS (SELECT * FROM q WHERE feed = 'cb'
         UNION ALL
         SELECT * FROM q c WHERE feed = 'cs'
           AND NOT EXISTS (SELECT 1 FROM q b WHERE b.feed = 'cb' AND b.code = c.code AND b.date = c.date)),
b AS (SELECT * FROM pick WHERE code IN (SELECT code FROM securities WHERE category = 'bond')
        AND close IS NOT NULL AND accrued IS NOT NULL),
l AS (SELECT code, date, close, accrued, lag(close) OVER w AS pc, lag(accrued) OVER w AS pa
      FROM b WINDOW w AS (PARTITION BY code ORDER BY date))
SELECT code, date, (close + CASE WHEN accrued < pa THEN pa ELSE 0 END) / pc - 1 AS r FROM l WHERE pc IS NOT NULL
"""

RATING_AS_OF_SQL = """
WITH r AS (
  SELECT code, effective_date, upper(regexp_replace(label, '^[\\s　]+|[\\s　]+$', '', 'g')) AS rating, updated_at
  FROM security_classes WHERE standard = 'rating' AND cancel_date IS NULL),
rr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY code, effective_date ORDER BY updated_at DESC, rating) AS rn
                      FROM r) WHERE rn = 1),
pairs AS (
  SELECT DISTINCT regexp_replace(code, '^[\\s　]+|[\\s　]+$', '', 'g') AS code, date FROM valuation_sheet
  WHERE level1 = '1103' AND code IS NOT NULL
  UNION
  SELECT DISTINCT code, date FROM account_positions WHERE asset_class = 'bond'),
b AS (SELECT p.code, p.date,
             (SELECT max(effective_date) FROM rr WHERE rr.code = p.code AND rr.effective_date <= p.date) AS before,
             (SELECT min(effective_date) FROM rr WHERE rr.code = p.code) AS first
      FROM pairs p)
SELECT b.code, b.date, coalesce(rr.rating, 'UNRATED') AS rating, rr.effective_date
FROM b LEFT JOIN rr ON rr.code = b.code AND rr.effective_date = coalesce(b.before, b.first)
"""
