"""UTC calendar arithmetic on epoch milliseconds, independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def _c(x):
    return F.col(x) if isinstance(x, str) else x


def floor_div(ms, unit: int) -> Column:
    """Exact floor division of a bigint by a positive constant."""
    m = _c(ms)
    return ((m - F.pmod(m, F.lit(unit))) / F.lit(unit)).cast("bigint")


def utc_day_ms(ms) -> Column:
    """Milliseconds since the start of the UTC day."""
    return F.pmod(_c(ms), F.lit(DAY_MS))


def utc_date(ms) -> Column:
    """UTC calendar date of an epoch-millisecond instant."""
    return F.date_from_unix_date(floor_div(ms, DAY_MS).cast("int"))


def utc_hour(ms) -> Column:
    """UTC hour of day (0-23)."""
    return (utc_day_ms(ms) / F.lit(HOUR_MS)).cast("int")


def utc_hour_start(ms) -> Column:
    """Start of the UTC hour holding an epoch-millisecond instant, as a timestamp."""
    m = _c(ms)
    return F.timestamp_millis(m - F.pmod(m, F.lit(HOUR_MS)))


def millis_of(ts) -> Column:
    """Epoch milliseconds of a timestamp column."""
    return F.unix_millis(_c(ts))


def with_calendar_parts(df: DataFrame, ms_col: str = "timestamp_val", tz: str = "UTC") -> DataFrame:
    """Add metric_hour, metric_month, metric_day and metric_year of an epoch-ms column.

    The parts are computed in ``tz`` without consulting the session time zone.
    """
    if tz == "UTC":
        d = utc_date(ms_col)
        hour = utc_hour(ms_col)
    else:
        local = F.convert_timezone(F.lit("UTC"), F.lit(tz),
                                   F.timestampadd("MILLISECOND", F.col(ms_col),
                                                  F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")))
        d = F.to_date(local)
        hour = F.hour(local)
    return df.withColumns({"metric_hour": hour, "metric_month": F.month(d),
                           "metric_day": F.dayofmonth(d), "metric_year": F.year(d)})
