"""TV throughput: 95th percentile of hourly TV downstream bytes per MAC domain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom import params as P
from headroom.functions.columns import domain_key, host_region, hourly_bytes_to_mbps, md_label
from headroom.operators.filters import trailing_week_filter
from headroom.operators.percentile import percentile_of_counts
from headroom.sources.sinks import working_table

TV_COLUMNS = ["xref", "cmts_host_name", "mac_domain", "region"]


def _tv_week(usage: DataFrame, as_of) -> DataFrame:
    cols = ["cmts_host_name", "cmts_md_if_index", "cm_mac_addr", "state", "event_date_utc", "down_bytes"]
    week = trailing_week_filter(usage.select(*cols), as_of, states=(P.TV_STATE,), require_host=False)
    return week.withColumn("mac_domain", md_label("cmts_md_if_index"))


def _labels(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"xref": domain_key("cmts_host_name", "mac_domain"), "region": F.coalesce(host_region("cmts_host_name"), F.lit(""))}
    )


def tv_throughput_p95(usage: DataFrame, as_of=P.DEFAULT_AS_OF, p: float = 0.95) -> DataFrame:
    """Per host and MAC domain label: exact p95 of hourly TV downstream bytes in Mbps, and TV modems.

    TV rows of the trailing week, NULL hosts kept as their own group;
    interfaces sharing a label merge. The percentile interpolates linearly
    at position ``p * (n - 1)`` of the ascending values.
    """
    week = _tv_week(usage, as_of)
    keys = ["cmts_host_name", "mac_domain"]
    # One pass over the usage gives both the rows of each byte count and the modems of each label.
    sets = [[*keys, "down_bytes"], [*keys, "cm_mac_addr"]]
    counts = week.groupingSets(sets, *keys, "down_bytes", "cm_mac_addr").agg(F.grouping("down_bytes").alias("of_modem"), F.count(F.lit(1)).alias("count"))
    counts = working_table(counts, "tv_value_counts")
    devices = counts.where("of_modem = 1").groupBy(*keys).agg(F.count("cm_mac_addr").alias("iptv_distinct_device"))
    pct = percentile_of_counts(counts.where("of_modem = 0 and down_bytes is not null"), keys, "down_bytes", p, out="p95_bytes")
    joined = devices.join(pct, [devices[k].eqNullSafe(pct[k]) for k in keys], "left").select(
        devices["cmts_host_name"], devices["mac_domain"], "iptv_distinct_device", "p95_bytes"
    )
    return _labels(joined).select(
        *TV_COLUMNS,
        hourly_bytes_to_mbps("p95_bytes").alias("throughput_ninety_fifth_mbps_iptv"),
        "iptv_distinct_device",
    )


def tv_throughput_p95_approx(usage: DataFrame, as_of=P.DEFAULT_AS_OF, p: float = 0.95, accuracy: int = 10000) -> DataFrame:
    """Approximate p95 of hourly TV downstream bytes per host and label, in Mbps.

    ``percentile_approx`` keeps a bounded, mergeable sketch per group; the
    value returned is an input value whose rank is within about
    ``1 / accuracy`` of ``p``. Modems are counted exactly.
    """
    week = _tv_week(usage, as_of)
    out = week.groupBy("cmts_host_name", "mac_domain").agg(
        F.percentile_approx("down_bytes", p, accuracy).alias("approx_bytes"),
        F.count_distinct("cm_mac_addr").alias("iptv_distinct_device"),
    )
    return _labels(out).select(
        *TV_COLUMNS,
        hourly_bytes_to_mbps("approx_bytes").alias("approx_p95_mbps"),
        "iptv_distinct_device",
    )
