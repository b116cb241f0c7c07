"""Putting the upgrade plan to work: costs, crews, segments to split and changes between runs."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from operator import and_

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headroom import params as P
from headroom.functions.columns import to_mega
from headroom.operators.filters import snapshot_filter
from headroom.plans.baseline import BASELINE_KEY


def upgrade_cost_by_hub_month(upgrades: DataFrame, prices: DataFrame) -> DataFrame:
    """Cost of each hub's T1 splits and T3/4 halvings per month; NULL for a kind without a price."""

    def cost(count: str, kind: str) -> Column:
        return F.col(count) * prices.where(F.col("upgrade") == kind).agg(F.max("unit_cost")).scalar()

    costs = upgrades.select("phub", "month", "t1_count", "t34_count", cost("t1_count", "T1").alias("t1_cost"), cost("t34_count", "T3/4").alias("t34_cost"))
    return costs.withColumn("total_cost", F.col("t1_cost") + F.col("t34_cost"))


def crew_upgrade_schedule(plan: DataFrame, crews: DataFrame, horizon: int = P.HORIZON) -> DataFrame:
    """When each planned upgrade gets done if a hub's crews finish only so many a month, and how late.

    Upgrades wait in one queue per hub: earliest due month first, then the
    fullest interface. As nothing overtakes, the n-th upgrade is done in the
    first month by which the crews have finished n. That running total needs
    only the counts per hub and month; single upgrades are ranked within
    their hub and due month.
    """
    jobs = plan.where("t1 = 1 or t34 = 1").select(
        *BASELINE_KEY, "mac_domain", F.col("month").alias("due_month"), F.when(F.col("t1") == 1, "T1").otherwise("T3/4").alias("kind"), "util_prev_month"
    )
    months = range(1, horizon + 1)
    due = jobs.groupBy("phub").agg(F.array(*[F.count_if(F.col("due_month") == m) for m in months]).alias("due"))
    most = [F.coalesce(F.max(F.when(F.col("month") == m, F.col("upgrades"))), F.lit(0)) for m in months]
    able = crews.groupBy("phub").agg(F.array(*most).alias("able"))

    def work(state: Column, month: Column) -> Column:
        arrived = state["arrived"] + F.get("due", month)
        finished = F.least(arrived, F.coalesce(F.element_at(state["finished"], -1), F.lit(0)) + F.coalesce(F.get("able", month), F.lit(0)))
        return F.struct(arrived.alias("arrived"), F.concat(state["finished"], F.array(finished)).alias("finished"))

    start = F.struct(F.lit(0).cast("long").alias("arrived"), F.array(F.lit(0).cast("long")).cast("array<bigint>").alias("finished"))
    totals = due.join(able, "phub", "left").select(
        "phub", "due", F.aggregate(F.sequence(F.lit(0), F.lit(horizon - 1)), start, work, lambda state: F.slice(state["finished"], 2, horizon)).alias("finished")
    )
    order = [F.round("util_prev_month", 6).desc(), *[F.col(c).asc_nulls_last() for c in ("cmts_name", "cmts_md_if_index", "topo_mac_domain", "cbu", "eng_region")]]
    ranked = jobs.withColumn("place", F.row_number().over(Window.partitionBy("phub", "due_month").orderBy(*order)))
    earlier = F.aggregate(F.slice("due", 1, F.col("due_month") - 1), F.lit(0).cast("long"), lambda a, b: a + b)
    done = F.size(F.filter("finished", lambda n: n < earlier + F.col("place"))) + 1
    timed = ranked.join(totals, "phub").withColumn("done_month", F.when(done <= horizon, done).cast("int"))
    return timed.select(*BASELINE_KEY, "mac_domain", "due_month", "kind", "done_month", (F.col("done_month") - F.col("due_month")).alias("months_late"))


def upgrade_plan_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Rows whose first upgrade (``first_month``, ``first_kind``) differs between two plans, and how."""

    def run(first: DataFrame, name: str) -> DataFrame:
        return first.select(*BASELINE_KEY, F.col("first_month").alias(f"{name}_month"), F.col("first_kind").alias(f"{name}_kind"), F.lit(True).alias(f"in_{name}"))

    both = run(previous, "old").unionByName(run(current, "new"), allowMissingColumns=True).groupBy(*BASELINE_KEY).agg(
        *[F.max(c).alias(c) for c in ("old_month", "old_kind", "new_month", "new_kind")],
        *[F.coalesce(F.max(c), F.lit(False)).alias(c) for c in ("in_old", "in_new")],
    )
    old, new = F.col("old_month"), F.col("new_month")
    change = F.when(old.isNull(), "added").when(new.isNull(), "removed").when(new < old, "earlier").when(new > old, "later").otherwise("kind")
    same = old.eqNullSafe(new) & F.col("old_kind").eqNullSafe(F.col("new_kind"))
    return both.where(~same).withColumn("change", change)


def forecast_change_drivers(previous: DataFrame, current: DataFrame, month: int = 12) -> DataFrame:
    """How much of the change in a MAC domain's forecast utilisation comes from capacity, internet load, growth and TV.

    Takes the forecast series of two runs. Starting from the previous run, the
    four inputs are replaced one after the other, so their parts add up to the
    whole change. Parts that need a missing value, or no capacity, are NULL.
    """
    inputs = ["capacity", "internet", "growth", "tv"]

    def run(series: DataFrame, name: str) -> DataFrame:
        values = [F.col("capacity_mbps"), F.get("rhsi_mbps", F.lit(0)), F.col("growth"), F.get("iptv_mbps", F.lit(month))]
        return series.select(*[F.col(c).alias(f"{name}_{c}") for c in [*BASELINE_KEY, "mac_domain"]], *[v.alias(f"{name}_{i}") for v, i in zip(values, inputs)])

    def utilisation(newer: int) -> Column:
        """With the first ``newer`` inputs of the later run."""
        capacity, internet, growth, tv = (F.col(f"{'new' if i < newer else 'old'}_{name}") for i, name in enumerate(inputs))
        return F.try_divide(internet * F.pow(growth, F.lit(month)) + tv, capacity)

    same = reduce(and_, [F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in BASELINE_KEY])
    both = run(previous, "old").join(run(current, "new"), same)
    return both.select(
        *[F.col(f"new_{c}").alias(c) for c in [*BASELINE_KEY, "mac_domain"]],
        utilisation(0).alias("old_util"),
        utilisation(4).alias("new_util"),
        *[(utilisation(i + 1) - utilisation(i)).alias(f"by_{name}") for i, name in enumerate(inputs)],
    )


def segment_loads(topology: DataFrame, segment_load: DataFrame, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Forward segments of every MAC domain on the snapshot day with their largest measured ``load``, NULL without one."""
    segment = ["cmts", "mac_domain", "fwd_seg"]
    segments = snapshot_filter(topology, "received_date", as_of).select(*segment).dropna().distinct()
    loads = snapshot_filter(segment_load, "received_date", as_of).groupBy(*segment).agg(F.max("ds_throughput_bps_95").alias("load"))
    return segments.join(loads, segment, "left")


def segment_split_plan(topology: DataFrame, segment_load: DataFrame, plan: DataFrame, as_of=P.DEFAULT_AS_OF) -> DataFrame:
    """Per MAC domain with several forward segments: the busiest one, and the month of its first T1 split.

    Loads are those of the snapshot day; of several for one segment the
    largest counts, and equal segments go by name. Without a measured segment
    there is none to name.
    """
    domain = ["cmts", "mac_domain"]
    busiest = F.min(F.when(F.col("load").isNotNull(), F.struct((-F.col("load")).alias("less"), "fwd_seg", "load"))).alias("top")
    domains = segment_loads(topology, segment_load, as_of).groupBy(*domain).agg(
        F.count(F.lit(1)).alias("segments"), F.count("load").alias("measured_segments"), busiest, F.sum("load").alias("total")
    )
    splits = plan.where("t1 = 1").groupBy(F.col("cmts_name").alias("cmts"), F.col("cmts_md_if_index").alias("mac_domain")).agg(F.min("month").alias("first_t1_month"))
    return domains.where("segments > 1").join(splits, domain, "left").select(
        *domain,
        "segments",
        "measured_segments",
        F.col("top.fwd_seg").alias("split_segment"),
        to_mega("top.load").alias("split_mbps"),
        F.try_divide(F.col("top.load").cast("double"), F.col("total").cast("double")).alias("split_share"),
        "first_t1_month",
    )


MOVES = (
    "cmts string, move int, fwd_seg string, home_md bigint, from_md bigint, to_md bigint, "
    "from_util_before double, from_util double, to_util double"
)


def relieve_host(segments: pd.DataFrame, limit: float) -> pd.DataFrame:
    """Moves that relieve the MAC domains of one host, in their order.

    Fractions keep utilisations exact, so that equal ones are seen as equal.
    Every move lowers the higher of the two utilisations, so moves come to an end.
    """
    capacity = {md: Fraction(mbps) * 1_000_000 for md, mbps in zip(segments["mac_domain"].tolist(), segments["capacity"].tolist())}
    held = {md: {} for md in capacity}
    for md, segment, load in zip(segments["mac_domain"].tolist(), segments["fwd_seg"], segments["load"].tolist()):
        held[md][segment, md] = load
    total = {md: sum(loads.values()) for md, loads in held.items()}

    def best_move(source: int):
        """The move from ``source`` that leaves the higher utilisation lowest, if any stays below its present one."""
        now = total[source] / capacity[source]
        options = []
        for (segment, home), load in held[source].items():
            left = (total[source] - load) / capacity[source]
            for target in capacity.keys() - {source}:
                filled = (total[target] + load) / capacity[target]
                if max(left, filled) < now:
                    options.append((max(left, filled), segment, home, target, now, left, filled))
        return min(options, default=None)

    moves = []
    while True:
        used = {md: total[md] / capacity[md] for md in capacity}
        crowded = sorted((md for md in used if used[md] > limit), key=lambda md: (-used[md], md))
        source, move = next(((md, move) for md in crowded if (move := best_move(md))), (None, None))
        if move is None:
            break
        _, segment, home, target, now, left, filled = move
        load = held[source].pop((segment, home))
        held[target][segment, home] = load
        total[source] -= load
        total[target] += load
        moves.append((segments["cmts"].iloc[0], len(moves) + 1, segment, home, source, target, float(now), float(left), float(filled)))
    return pd.DataFrame(moves, columns=[column.split()[0] for column in MOVES.split(", ")])


def segment_rebalance_plan(topology: DataFrame, segment_load: DataFrame, snapshot: DataFrame, as_of=P.DEFAULT_AS_OF, limit: float = P.CONGESTION_THRESHOLD) -> DataFrame:
    """Which forward segments to move to another MAC domain of their host, so that none stays above ``limit`` without need.

    The fullest MAC domain that a move can help gives a segment away, again
    and again. MAC domains with an unmeasured segment or without capacity take
    no part. Each move depends on those before it, so a host is worked
    through in one piece; its ports bound how many segments it has. Hosts
    without a MAC domain above the limit are left out beforehand.
    """
    domain, host = Window.partitionBy("cmts", "mac_domain"), Window.partitionBy("cmts")
    capacity = snapshot.groupBy(F.col("cmts_host_name").alias("cmts"), F.col("cmts_md_if_index").alias("mac_domain")).agg(F.max("total_ds_capacity_mbps").alias("capacity"))
    measured = segment_loads(topology, segment_load, as_of).withColumns({"gaps": F.count_if(F.col("load").isNull()).over(domain), "total": F.sum("load").over(domain)})
    usable = measured.where("gaps = 0").join(capacity.where("capacity > 0"), ["cmts", "mac_domain"])
    # A hair below the limit, as this division rounds; the exact comparison follows.
    crowded = usable.withColumn("fullest", F.max(to_mega("total") / F.col("capacity")).over(host)).where(F.col("fullest") > limit * (1 - 1e-9))
    return crowded.select("cmts", "mac_domain", "fwd_seg", "load", "capacity").groupBy("cmts").applyInPandas(lambda segments: relieve_host(segments, limit), MOVES)
