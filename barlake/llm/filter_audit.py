"""How text filters act on each other: what each removes in every order of applying them.

Every document is reduced to the set of filters that it fails, a mask of five
bits.  A recursive query then extends each sequence of filters by every filter
not yet used and tells for each mask what the last one does to it; the counts
of documents by mask turn that into the figures of the step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.session import cut_lineage
from barlake.sources.tables import table_path

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SIGNS = "[#$%&*|]"
GAP = r"[\x20\x09-\x0D]+"

#: One row per sequence of distinct filters and mask.  There are 32 masks, whatever the data.
STEPS_SQL = """
WITH RECURSIVE filters (letter, bit) AS (VALUES ('A', 1), ('B', 2), ('C', 4), ('D', 8), ('E', 16)),
steps (applied_filters, letter, bit, applied, step, mask, kept, removed, redundant) AS (
    SELECT '', '', 0, 0, 0, CAST(id AS INT), true, false, false FROM range(32)
    UNION ALL
    SELECT concat(applied_filters, f.letter), f.letter, f.bit, applied | f.bit, step + 1, mask,
           (mask & (applied | f.bit)) = 0,
           (mask & applied) = 0 AND (mask & f.bit) <> 0,
           (mask & applied) <> 0 AND (mask & f.bit) <> 0
    FROM steps JOIN filters f ON (applied & f.bit) = 0
)
SELECT * FROM steps WHERE step > 0
"""


def failed_filters(text: Column) -> Column:
    """The filters A to D that a text fails, as bits: too short, repetitive, loud, or with odd signs."""
    words = F.array_remove(F.split(text, GAP, -1), "")
    sizes = F.transform(F.array(words), lambda w: F.struct(
        F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))[0]
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    bit = lambda fails, value: F.when(fails, value).otherwise(0)
    return F.transform(F.array(sizes), lambda n: (
        bit(n["all"] < MIN_WORDS, 1) + bit(100 * n["distinct"] < MIN_DISTINCT_PERCENT * n["all"], 2)))[0] + \
        bit(100 * capitals > MAX_CAPITALS_PERCENT * F.length(text), 4) + bit(text.rlike(SIGNS), 8)


def mask_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by `part` (their source) and `mask`: `n`, and of them `good` and `toxic` ones.

    Filter E is failed by a text that a smaller doc_id has too.  Rows without an
    id fail it never and make no other row fail it.  A null text or source is
    empty.  A document is good or toxic if any of its labels says so.

    Copies are counted before they are brought together, so that one text that
    most documents share is no burden for a task.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = (documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"),
                             F.sha2(text, 256).alias("digest"), failed_filters(text).alias("mask"))
            .join(marks, "doc_id", "left").fillna(False, ["good", "toxic"]))
    kind = ["digest", "part", "mask", "good", "toxic"]
    same = (rows.groupBy("doc_id", *kind).agg(F.count("*").alias("n")).groupBy(*kind)
            .agg(F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))), F.lit(0)).alias("nameless"),
                 F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first")))
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    later = F.col("n") - F.col("nameless") - F.when(F.col("first.doc_id") == F.col("smallest"), F.col("first.n")).otherwise(0)
    return (same.withColumn("smallest", smallest).withColumn("later", later)
            .select("part", "good", "toxic", F.inline(F.array(
                F.struct("mask", (F.col("n") - F.col("later")).alias("n")),
                F.struct((F.col("mask") + 16).alias("mask"), F.col("later").alias("n")))))
            .where("n > 0").groupBy("part", "mask")
            .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
                 F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic")))


def audit_orders(counts: DataFrame) -> DataFrame:
    """The figures of each step of all 120 orders of the five filters, for every part of `mask_counts`.

    `filter_order` names the filters in order, and `step` (from 1) the one in
    question.  `kept`: documents left after it; `removed`: those it removes;
    `redundant`: those that fail it but were removed before; `unique_fails`:
    those that fail it alone; `good_lost`, `toxic_lost`: good and toxic ones
    among the removed; `shapley`: what the filter removes, summed over all
    orders.
    """
    steps = cut_lineage(counts.sparkSession.sql(STEPS_SQL))
    total = lambda condition, value="n": F.sum(F.when(condition, F.col(value)).otherwise(0)).cast("long")
    figures = (counts.join(F.broadcast(steps), "mask").groupBy("part", "applied_filters", "letter").agg(
        total(F.col("kept")).alias("kept"), total(F.col("removed")).alias("removed"),
        total(F.col("redundant")).alias("redundant"), total(F.col("mask") == F.col("bit")).alias("unique_fails"),
        total(F.col("removed"), "good").alias("good_lost"), total(F.col("removed"), "toxic").alias("toxic_lost")))
    orders = (steps.where("step = 5").select(F.col("applied_filters").alias("filter_order")).distinct()
              .select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(5))).alias("step"))
              .withColumn("applied_filters", F.substr("filter_order", F.lit(1), F.col("step"))))
    return (figures.join(F.broadcast(orders), "applied_filters")
            .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "letter")))
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                    "good_lost", "toxic_lost", "shapley"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters do to each other on all `documents` of a table folder."""
    return audit_orders(mask_counts(spark.read.parquet(table_path(folder, "documents")),
                                    spark.read.parquet(table_path(folder, "labels"))))
