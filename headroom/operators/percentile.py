"""Exact grouped percentile of a column, without holding a group in one task.

Spark's built-in ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so a group that carries a large share of the rows must
fit in one task's memory. Here the rows are counted once per group and value.
These counts are all that later steps read: they are sorted into slices cut
from the data's own range, and stored. A running total over the slices of a
group, of which there are no more than tasks, tells in which slice the wanted
ranks lie, and only these slices are counted through value by value. The
result equals ``percentile``: linear interpolation between the two values
around position ``p * (n - 1)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headroom.sources.sinks import working_table


def value_counts(df: DataFrame, keys, col: str) -> DataFrame:
    """Number of rows ``count`` of each non-NULL value of ``col`` in each group; NULL keys form their own group."""
    return df.where(F.col(col).isNotNull()).groupBy(*keys, col).count()


def percentile_of_counts(counts: DataFrame, keys, col: str, p: float, out: str = "percentile") -> DataFrame:
    """Exact percentile of the values that ``value_counts`` counted: one row per group."""
    if not 0.0 <= p <= 1.0:
        raise ValueError("percentile must lie in [0, 1]")
    keys = list(keys)
    group = [f"__g{i}" for i in range(len(keys))]
    rows = counts.select(*[F.col(k).alias(g) for k, g in zip(keys, group)], F.col(col).alias("__x"), F.col("count").alias("__c"))
    rows = working_table(rows.repartitionByRange(*group, "__x").withColumn("__slice", F.spark_partition_id()), "value_slices")

    slices = rows.groupBy(*group, "__slice").agg(F.sum("__c").alias("__in_slice"))
    whole = Window.partitionBy(*group)
    up_to = whole.orderBy("__slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices = slices.withColumn("__before", F.sum("__in_slice").over(up_to) - F.col("__in_slice"))
    slices = slices.withColumn("__at", F.lit(float(p)) * (F.sum("__in_slice").over(whole) - 1).cast("double"))

    def holds(before: str, count: str):
        """Whether one of the two ranks around the position is among these rows."""
        return (F.col(before) <= F.ceil("__at")) & (F.floor("__at") < F.col(before) + F.col(count))

    chosen = slices.where(holds("__before", "__in_slice")).select(*[F.col(g).alias(f"{g}s") for g in group], F.col("__slice").alias("__s"), "__before", "__at")
    same = rows["__slice"] == chosen["__s"]
    for g in group:
        same = same & rows[g].eqNullSafe(chosen[f"{g}s"])
    within = Window.partitionBy(*group, "__slice").orderBy("__x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = rows.join(chosen, same).withColumn("__first", F.col("__before") + F.sum("__c").over(within) - F.col("__c"))
    # The lower of the values left is the one at the rank below the position, the higher the one above.
    ends = ranked.where(holds("__first", "__c")).groupBy(*group).agg(F.min("__x").cast("double").alias("lo"), F.max("__x").cast("double").alias("hi"), F.first("__at").alias("at"))
    between = (F.ceil("at") - F.col("at")) * F.col("lo") + (F.col("at") - F.floor("at")) * F.col("hi")
    return ends.select(*[F.col(g).alias(k) for g, k in zip(group, keys)], F.when(F.col("lo") == F.col("hi"), F.col("lo")).otherwise(between).alias(out))


def exact_percentile(df: DataFrame, keys, col: str, p: float, out: str = "percentile") -> DataFrame:
    """Exact percentile of ``col`` per group: one row per group with a non-NULL value; ``df`` is read once."""
    keys = list(keys)
    return percentile_of_counts(value_counts(df, keys, col), keys, col, p, out)
