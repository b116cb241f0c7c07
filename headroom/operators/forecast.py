"""Month-by-month forecast operators.

A forecast is an ``array<double>`` on its MAC-domain row, built by a fold
(``aggregate`` over ``sequence(1, horizon)``) of constant plan size. Each
month is computed from the previous one in month order, exactly as a
month-by-month spreadsheet would, and a NULL carries forward. Nothing
shuffles: each row is forecast where it sits. ``to_long`` turns the arrays
into one row per month for output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headroom import params as P
from headroom.functions.columns import col_


def _check_horizon(horizon: int) -> None:
    if horizon < 1:
        raise ValueError("the forecast horizon must be at least one month")


def _seed(base) -> Column:
    # Cast the seed so its element is nullable: a non-nullable seed would turn
    # a NULL step into 0.0 instead of NULL.
    return F.array(col_(base).cast("double")).cast("array<double>")


def compound_projection(base, factor, horizon: int = P.HORIZON) -> Column:
    """``R[0] = base``; ``R[k] = R[k-1] * factor`` for k = 1..horizon."""
    _check_horizon(horizon)
    f = col_(factor).cast("double")
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(horizon)),
        _seed(base),
        lambda acc, k: F.concat(acc, F.array(F.element_at(acc, -1) * f)),
    )


def plan_by_month(plan: DataFrame, months: int = P.PLAN_MONTHS, min_rows: int = P.MIN_PLAN_ROWS) -> DataFrame:
    """The plan as one row holding ``plan`` (array of ``months`` values) and ``plan_rows``.

    Rows are ordered by date (NULL dates last); month k < ``months`` takes row
    k and the last month takes the last row, so rows between are unused. A
    plan under ``min_rows`` rows fails with a clear message when evaluated.
    """
    rows = plan.select(
        F.struct(
            F.col("forecast_date").isNull().alias("nd"),
            F.col("forecast_date").alias("d"),
            F.col("forecast_subscriber").cast("double").alias("v"),
        ).alias("r")
    ).agg(F.sort_array(F.collect_list("r")).alias("rows"), F.count(F.lit(1)).alias("plan_rows"))
    values = F.transform(F.col("rows"), lambda r: r["v"])
    head = F.slice(values, 1, months - 1)
    picked = F.concat(head, F.array(F.try_element_at(values, F.lit(-1))))
    msg = f"the subscriber plan needs at least {min_rows} monthly rows"
    return rows.select(
        F.when(F.col("plan_rows") < min_rows, F.raise_error(F.lit(msg))).otherwise(picked).alias("plan"),
        F.col("plan_rows"),
        F.col("rows"),
    )


def allocate_subscribers(share, plan, months: int = P.PLAN_MONTHS) -> Column:
    """Subscribers added per plan month: ``round(share * plan[k] / 100)``, k = 1..months.

    Written element by element (the plan has a fixed length) so the plan may
    be a scalar subquery, which higher-order functions do not accept.
    """
    s = col_(share).cast("double")
    p = col_(plan)
    return F.array(*[F.round(s * F.element_at(p, k) / F.lit(100.0), 0) for k in range(1, months + 1)])


def added_load(additions, rate, months: int = P.PLAN_MONTHS) -> Column:
    """Mbps added per plan month: ``round(additions[k] * rate, 2)``."""
    r = col_(rate).cast("double")
    a = col_(additions)
    return F.array(*[F.round(F.element_at(a, k) * r, 2) for k in range(1, months + 1)])


def cumulative_projection(
    base,
    share,
    monthly_mbps,
    horizon: int = P.HORIZON,
    share_scale: float = 1.0,
    extra_mbps: float = P.TV_EXTRA_MBPS,
    extra_from: int = P.TV_EXTRA_FROM_MONTH,
    plan_months: int = P.PLAN_MONTHS,
) -> Column:
    """``V[0] = base``; ``V[k] = V[k-1] + round(share * mbps[min(k, 12)], 3)``, plus ``extra_mbps`` from ``extra_from``.

    ``share`` is used as given (a 0-100 percentage times ``share_scale``); a
    NULL term makes that month and every later month NULL.
    """
    _check_horizon(horizon)
    s = col_(share).cast("double") * F.lit(float(share_scale))
    mbps = col_(monthly_mbps)

    def step(acc, k):
        added = F.round(s * F.element_at(mbps, F.least(k, F.lit(plan_months))), 3)
        # (previous + added) + extra, with extra 0.0 before extra_from: adding 0.0 is exact.
        extra = F.when(k >= F.lit(extra_from), F.lit(float(extra_mbps))).otherwise(F.lit(0.0))
        return F.concat(acc, F.array(F.element_at(acc, -1) + added + extra))

    return F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), _seed(base), step)


def total_traffic(internet, tv) -> Column:
    """Month-wise sum of two series; NULL where either is NULL."""
    return F.zip_with(col_(internet), col_(tv), lambda r, v: r + v)


UPGRADE_STEP = "struct<month:int,util_prev_month:double,t1:int,t34:int,adj:double>"


def plan_upgrades(traffic, capacity, segments, threshold=P.CONGESTION_THRESHOLD, relief: float = P.T34_RELIEF, initial: float = P.INITIAL_ADJUSTMENT, horizon: int = P.HORIZON) -> Column:
    """Upgrade decisions for months 1..horizon as an array of structs.

    For month k: ``util_prev_month = T[k-1] / capacity * adj[k-1]``; above the
    threshold an MD with several segments takes a T1 split (its load drops by
    one segment's share) and an MD with one segment a T3/4 (its load is
    multiplied by ``relief``). The comparison is strict; a NULL utilisation or
    a NULL or zero segment count gives no upgrade. The segment count never
    changes, so an upgrade can repeat. ``threshold`` is a number or a column.

    The fold's accumulator is the array of decisions so far (seeded with
    month 0); each step computes the month's utilisation once and binds it
    through a one-element ``transform`` so the decision reads it without
    evaluating it again.
    """
    _check_horizon(horizon)
    cap = col_(capacity).cast("double")
    n = col_(segments)
    thr = col_(threshold) if isinstance(threshold, (str, Column)) else F.lit(float(threshold))
    seed = F.array(
        F.struct(
            F.lit(0).alias("month"),
            F.lit(None).cast("double").alias("util_prev_month"),
            F.lit(0).alias("t1"),
            F.lit(0).alias("t34"),
            F.lit(float(initial)).alias("adj"),
        )
    ).cast(f"array<{UPGRADE_STEP}>")

    def fold(series):
        def step(acc, k):
            adj = F.element_at(acc, -1)["adj"]
            util = F.try_divide(F.element_at(series, k).cast("double"), cap) * adj

            def decide(u):
                over = F.coalesce(u > thr, F.lit(False))
                t1 = over & F.coalesce(n > 1, F.lit(False))
                t34 = over & F.coalesce(n == 1, F.lit(False))
                new_adj = (
                    F.when(t1, adj * ((n - F.lit(1)).cast("double") / n.cast("double")))
                    .when(t34, adj * F.lit(float(relief)))
                    .otherwise(adj)
                )
                return F.struct(
                    k.cast("int").alias("month"),
                    u.alias("util_prev_month"),
                    t1.cast("int").alias("t1"),
                    t34.cast("int").alias("t34"),
                    new_adj.alias("adj"),
                )

            return F.concat(acc, F.transform(F.array(util), decide))

        return F.slice(F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), seed, step), 2, horizon)

    # Bind the traffic series once per row, so an upstream expression is never re-evaluated per month.
    return F.element_at(F.transform(F.array(col_(traffic)), fold), 1)


def to_long(df: DataFrame, keep, series: dict, first_month: int = 0) -> DataFrame:
    """One row per month from equally long arrays: ``keep`` columns, ``month`` and one column per series."""
    names = list(series)
    zipped = F.arrays_zip(*[col_(series[n]).alias(n) for n in names])
    exploded = df.select(*keep, F.posexplode(zipped).alias("__pos", "__v"))
    return exploded.select(
        *keep,
        (F.col("__pos") + F.lit(first_month)).cast("int").alias("month"),
        *[F.col("__v")[n].alias(n) for n in names],
    )
