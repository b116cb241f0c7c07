"""Default parameters of the capacity forecast.

Every job takes these as keyword arguments; the defaults are the values the
forecast model was built around. Nothing in the library reads the wall clock:
the run time ``as_of`` is always explicit.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

UTC = _dt.timezone.utc

# Run time the bundled data are laid out around (06:00 UTC on the run date).
DEFAULT_AS_OF = _dt.datetime(2026, 3, 15, 6, 0, 0, tzinfo=UTC)

# Service states of the usage feed.
TV_STATE = "2_WAVE3_MANAGED"
INTERNET_STATES = ("Valid", "1_WAVE3_HSI")
KNOWN_STATES = (TV_STATE,) + INTERNET_STATES

# Channel kinds of channel_util: OFDM and SC-QAM carry load, P is excluded.
OFDM_KIND = "O"
SCQAM_KIND = "S"
EXCLUDED_KIND = "P"
ALL_DAY_FLAG = "A"
NETWORK_HOST_PREFIX = "cmts"

# Days between the run date and the capacity / topology snapshot.
SNAPSHOT_LAG_DAYS = 3

# Growth periods, in days before the run date, both bounds inclusive.
CURRENT_PERIOD = (31, 1)
PRIOR_PERIOD = (397, 366)
GROWTH_PERIODS_PER_YEAR = 12

# Business units counted as non-Atlantic; every other unit, NULL included, is Atlantic.
NON_ATLANTIC_UNITS = ("GTA", "ONT")
NON_ATLANTIC = "non_Atlantic"
ATLANTIC = "Atlantic"

# Label written in place of a missing hub or business unit.
MISSING_LABEL = "N/A"

# Utilisation above which an upgrade is planned, and the months it should last.
CONGESTION_THRESHOLD = 0.75
T1_MONTHS = 3
T3_4_MONTHS = 6
T5_OFFSET = 0.01

# Relief of a T3/4 upgrade (load halves) and the starting adjustment factor.
T34_RELIEF = 0.5
INITIAL_ADJUSTMENT = 1.0

# Forecast horizon: months 0..17, twelve plan months.
HORIZON = 17
PLAN_MONTHS = 12
MIN_PLAN_ROWS = 11

# TV forecast: a flat 1 Mbps is added every month from month 5 on.
TV_EXTRA_MBPS = 1.0
TV_EXTRA_FROM_MONTH = 5

# Planning assumptions carried on every domain profile row, as the model
# states them: share of traffic with caps, traffic increase without caps,
# TV savings, reduction from GB suspension and GB concurrency.
ASSUMPTIONS = (
    ("perc_traffic_with_caps", 0.05),
    ("perc_increase_in_traffic_with_no_caps", 0.30),
    ("iptv_savings", 0.195),
    ("reduction_of_gb_suspension", 0.13),
    ("gb_concurrency", 0.58),
)

# Bytes in one hour to megabits per second (binary megabits, as the usage feed is read).
BYTES_PER_HOUR_TO_MBPS = 8.0 / 1024.0 / 1024.0 / 3600.0


@dataclass(frozen=True)
class UpgradeRule:
    """How the upgrade plan reacts to congestion."""

    threshold: float = CONGESTION_THRESHOLD
    relief: float = T34_RELIEF
    initial: float = INITIAL_ADJUSTMENT


def as_timestamp(as_of) -> _dt.datetime:
    """Normalise a run time given as datetime, date or ISO text to an aware UTC datetime."""
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    if isinstance(as_of, _dt.datetime):
        if as_of.tzinfo is None:
            return as_of.replace(tzinfo=UTC)
        return as_of.astimezone(UTC)
    if isinstance(as_of, _dt.date):
        return _dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=UTC)
    raise TypeError(f"cannot read a run time from {as_of!r}")


def run_date(as_of) -> _dt.date:
    """The UTC calendar date of a run time."""
    return as_timestamp(as_of).date()


def as_date(value) -> _dt.date:
    """Normalise a date given as date, datetime or ISO text."""
    if isinstance(value, _dt.datetime):
        return as_timestamp(value).date()
    if isinstance(value, _dt.date):
        return value
    if isinstance(value, str):
        return _dt.date.fromisoformat(value[:10])
    raise TypeError(f"cannot read a date from {value!r}")


def trailing_week_dates(as_of, days: int = 7) -> tuple[_dt.date, _dt.date]:
    """Dates whose midnight lies in ``[as_of - days, as_of]``.

    A date column compared with a timestamp range is a range of whole dates;
    computing the bounds here keeps the predicate a plain date range that
    reaches the Parquet scan and prunes date partitions.
    """
    ts = as_timestamp(as_of)
    start = ts - _dt.timedelta(days=days)
    first = start.date()
    if _dt.datetime(first.year, first.month, first.day, tzinfo=UTC) < start:
        first = first + _dt.timedelta(days=1)
    return first, ts.date()
