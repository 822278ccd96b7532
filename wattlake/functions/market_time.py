"""Column builders for market time: delivery days, deadlines and issue times.

A delivery day is a local calendar day of the zone's market time zone, so it
lasts 23, 24 or 25 hours. Instants are UTC ``TimestampType`` values and the
session time zone is UTC (see ``sources.tables.ensure_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlake.config import DEFAULT_CONFIG, MarketConfig


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_time(ts, tz) -> Column:
    """Wall-clock time of a UTC instant in time zone ``tz`` (a column)."""
    return F.from_utc_timestamp(_col(ts), _col(tz))


def delivery_date(ts, tz) -> Column:
    """Local calendar date of a UTC instant."""
    return F.to_date(local_time(ts, tz))


def local_midnight_utc(day, tz) -> Column:
    """UTC instant of local midnight at the start of ``day``."""
    return F.to_utc_timestamp(F.to_timestamp(_col(day)), _col(tz))


def day_ahead_deadline(day, tz, cfg: MarketConfig = DEFAULT_CONFIG) -> Column:
    """``cfg.day_ahead_hour``:``minute`` local time on the day before ``day``, in UTC."""
    local = F.to_timestamp(F.date_sub(_col(day), 1)) + F.make_dt_interval(
        F.lit(0), F.lit(cfg.day_ahead_hour), F.lit(cfg.day_ahead_minute)
    )
    return F.to_utc_timestamp(local, _col(tz))


def intraday_deadline(ts, cfg: MarketConfig = DEFAULT_CONFIG) -> Column:
    return _col(ts) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(cfg.intraday_lead_minutes))


def interval_deadline(ts, tz, horizon: str, cfg: MarketConfig = DEFAULT_CONFIG) -> Column:
    """The decision deadline of the interval starting at ``ts``."""
    if horizon == "intraday":
        return intraday_deadline(ts, cfg)
    if horizon == "day_ahead":
        return day_ahead_deadline(delivery_date(ts, tz), tz, cfg)
    raise ValueError(f"unknown horizon {horizon!r}")


def issue_time(ts, lead_days) -> Column:
    """Upper bound on when a weather run of ``lead_days`` before ``ts`` was issued."""
    return _col(ts) - F.make_dt_interval(_col(lead_days))


def shift_hours(ts, hours: float) -> Column:
    return _col(ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(int(round(hours * 60))))


def hours_between(later, earlier) -> Column:
    """Difference of two instants in hours, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(3_600_000_000.0)


def zone_tz(tz_col: str = "market_tz", cfg: MarketConfig = DEFAULT_CONFIG) -> Column:
    """The zone's market time zone, the default zone when it is unknown."""
    return F.coalesce(F.col(tz_col), F.lit(cfg.default_tz))
