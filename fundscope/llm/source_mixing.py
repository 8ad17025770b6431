"""Mixing of sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled, laid end to end and cut into blocks of equal words.  The mix is a row of slots.  Each source
has slots at even distances, the first of source number i at the i-th golden-ratio point of one distance, so that every stretch of the
mix is near the targets, not only the whole.  A source's slots take its blocks in turn, start over when it has no more, and end at its target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscope.operators.materialize import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Blocks that all documents are cut into, about; a source has one at least.
SLOTS = 1 << 14
#: Cells by which a source's shuffled documents, and the sources' stretches of the weights, are looked up.
CELLS = 1 << 10
GOLDEN = 0.6180339887498949


def targets(sources: DataFrame, weights: tuple[float, ...], repeats: int) -> DataFrame:
    """``sources`` (source, source_size) with number, weight and target.

    Sources take the weights in turn, in code point order with null last.  Targets share out the total size by weight; none is
    above ``repeats`` times its source, and what that leaves goes to the others by weight.  There is one row a source here.
    """
    named = (sources.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
             .withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), (F.col("number") - 1) % len(weights)))
             .withColumn("most", (F.col("source_size") * repeats).cast("double")))
    by_ratio = Window.orderBy(F.col("most") / F.col("weight"), "number")
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    up, down = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(up), F.lit(0.0))) / F.sum("weight").over(down)
    # Sources fill up in the order of most / weight; the first that the level does not fill sets it for all that follow.
    return (named.withColumn("level", level).withColumn("level", F.first(F.when(F.expr("level <= most / weight"), F.col("level")), ignorenulls=True).over(whole))
            .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most")))).drop("level"))


def _laid_out(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Documents with the words of their source before them (``begin``), in shuffled order.

    Places are summed up by cell first, then within cells, so that no task sorts a whole source.
    """
    docs = (docs.join(sources.select("source", "number"), docs["source"].eqNullSafe(sources["source"])).drop(sources["source"])
            .withColumn("cell", F.pmod("order", F.lit(CELLS))))
    cells = docs.groupBy("number", "cell").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("number").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("number", "cell", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("number", "cell").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (docs.withColumn("end", F.sum("size").over(within)).join(cells, ["number", "cell"])
            .withColumn("begin", F.col("offset") + F.col("end") - F.col("size")).drop("cell", "end", "offset"))


def _slots(sources: DataFrame) -> DataFrame:
    """Slot, source number, block and ``most``: which block of which source each slot takes, up to that many words of the source.

    A source has as many slots as its goal needs, at even distances.  Slots are numbered by cell first, then within cells.
    """
    turns = (sources.where("goal > 0").withColumn("turns", F.expr("(goal * blocks + source_size - 1) div source_size"))
             .withColumn("turn", F.explode(F.expr("sequence(0, turns - 1)")))
             .withColumn("place", (F.col("turn") + F.col("number") * GOLDEN % 1) / F.col("turns")).withColumn("cell", F.floor(F.col("place") * CELLS)))
    before = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = turns.groupBy("cell").count().select("cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    return (turns.withColumn("rank", F.row_number().over(Window.partitionBy("cell").orderBy("place", "number"))).join(cells, "cell")
            .select((F.col("offset") + F.col("rank") - 1).alias("slot"), "number", (F.col("turn") % F.col("blocks")).alias("block"),
                    F.expr("goal - turn div blocks * source_size").alias("most")))


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), repeats: int = 3) -> tuple[DataFrame, DataFrame]:
    """A mix as long as all documents together, with each source near its target.

    ``docs`` has doc_id, text and source; other columns are ignored.  Returns two tables.  The first has a row for each
    input row: doc_id, source, order (a key of id and text), size (words), source_size, target, taken (words that the mix takes of it, repeats counted; at most
    ``repeats`` times its size).  The second is the schedule: slot, doc_id, source, order, from_word and n_words, in which a document
    that crosses blocks has several rows.  A null text has no words; a null source is a source of its own; repeated rows are
    documents of their own.  Reruns agree.
    """
    sized = materialize(docs.select(
        F.col("doc_id"), F.col("source").cast("string").alias("source"), F.xxhash64("doc_id", "text").alias("order"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sources = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, repeats)
    block_words = F.greatest(F.sum("source_size").over(every) / SLOTS, F.lit(1.0))
    # Whole words, rounded so that the sum of all sources stays.
    so_far = F.sum("target").over(Window.orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sources = materialize(sources.withColumn("blocks", F.greatest(F.round(F.col("source_size") / block_words), F.lit(1.0)).cast("long"))
                          .withColumn("until", F.round(so_far).cast("long"))
                          .withColumn("goal", F.least(F.col("until") - F.lag("until", 1, 0).over(Window.orderBy("number")), F.col("source_size") * repeats)).drop("until"))
    placed = materialize(_laid_out(sized, sources))

    # Block b of a source holds its words from floor(b * size / blocks) on.
    parts = (placed.where("size > 0").join(sources.select("number", "source_size", "blocks"), "number")
             .withColumn("block", F.explode(F.expr("sequence(greatest(begin * blocks div source_size - 1, 0), least((begin + size) * blocks div source_size + 1, blocks - 1))")))
             .withColumn("low", F.expr("greatest(begin, block * source_size div blocks)"))
             .withColumn("high", F.expr("least(begin + size, (block + 1) * source_size div blocks)")).where("low < high"))
    schedule = (parts.join(_slots(sources), ["number", "block"])
                .withColumn("high", F.least("high", "most")).where("low < high")
                .select("slot", "doc_id", "source", "order", "number", "begin", (F.col("low") - F.col("begin")).alias("from_word"), (F.col("high") - F.col("low")).alias("n_words")))
    taken = schedule.groupBy("number", "begin").agg(F.sum("n_words").alias("taken"))
    report = (placed.join(sources.select("number", "source_size", "target"), "number")
              .join(taken.withColumn("filled", F.lit(True)), ["number", "begin"], "left")
              .select("doc_id", "source", "order", "size", "source_size", "target", F.when((F.col("size") > 0) & F.col("filled"), F.col("taken")).otherwise(0).alias("taken")))
    return report, schedule.drop("number", "begin")


def source_mix_report(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with weights 1, 2 and 3 in turn."""
    report, _ = mix(spark.read.parquet(f"{root}/documents.parquet"))
    return report.select("doc_id", "size", "source_size", "target", "taken")
