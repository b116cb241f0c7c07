"""Joins between facts, derived tables and the site dimension.

No join is hinted: the planner broadcasts a side whose measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution re-checks the
size at run time) and shuffles both sides otherwise, splitting skewed keys.
Fact tables are aggregated to MAC-domain grain before any join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.functions.columns import md_label


def join_frames(frames, on, how: str = "inner") -> DataFrame:
    """Left-deep join of two or more frames on one key list with one join type."""
    frames = list(frames)
    if len(frames) < 2:
        raise ValueError("join_frames needs at least two frames")
    return reduce(lambda left, right: left.join(right, on=on, how=how), frames)


def attach_segment_counts(capacity: DataFrame, counts: DataFrame, extra_keys=()) -> DataFrame:
    """Left join of capacity rows to topology groups of the same host and MAC domain label.

    Two topology interfaces sharing a label both attach; no topology gives
    NULL interface and count. ``extra_keys`` are further (capacity column,
    topology column) pairs to match, such as the snapshot date.
    """
    extra = [(c, t, f"__topo_x{i}") for i, (c, t) in enumerate(extra_keys)]
    groups = counts.select(
        F.col("cmts").alias("__topo_host"),
        F.col("mac_domain").alias("topo_mac_domain"),
        md_label("mac_domain").alias("__topo_label"),
        "ct_fwd_seg_in_md",
        *[F.col(t).alias(alias) for _, t, alias in extra],
    )
    cond = (capacity["cmts_host_name"] == groups["__topo_host"]) & (capacity["mac_domain"] == groups["__topo_label"])
    for c, _, alias in extra:
        cond = cond & (capacity[c] == groups[alias])
    return capacity.join(groups, cond, "left").drop("__topo_host", "__topo_label", *[a for _, _, a in extra])


def attach_global_mean(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add the mean of ``col`` over all rows (NULLs ignored) to every row.

    The mean is a scalar subquery: computed once, no cross join, no collect.
    """
    return df.withColumn(out, df.agg(F.avg(col)).scalar())
