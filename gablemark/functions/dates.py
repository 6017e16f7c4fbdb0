"""Date and time expressions for TIMESTAMP_NTZ columns, all independent of the session time zone."""

from dataclasses import dataclass
from datetime import datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from gablemark.clock import RUN_HOURS


def timestamp_literal(value: datetime) -> Column:
    return F.lit(value.isoformat()).cast("timestamp_ntz")


@dataclass(frozen=True)
class Period:
    """A time interval from `start` (inclusive) to `end` (exclusive)."""

    start: datetime
    end: datetime

    def holds(self, column: str) -> Column:
        return (F.col(column) >= timestamp_literal(self.start)) & (
            F.col(column) < timestamp_literal(self.end)
        )


def last_days(now: datetime, days: int, skip: int = 0) -> Period:
    """Return the last `days` complete days before `now`, shifted back by `skip` days."""
    end = datetime.combine(now.date(), time()) - timedelta(days=skip)
    return Period(end - timedelta(days=days), end)


def last_months(now: datetime, months: int, skip: int = 0) -> Period:
    """Return the last `months` complete calendar months before `now`, shifted back by `skip` months."""
    return Period(first_of_month(now, -skip - months), first_of_month(now, -skip))


def first_of_month(now: datetime, month_offset: int = 0) -> datetime:
    year, month = divmod(now.year * 12 + now.month - 1 + month_offset, 12)
    return datetime(year, month + 1, 1)


def truncate_to_day(column: str) -> Column:
    return F.col(column).cast("date")


def truncate_to_week(column: str) -> Column:
    """Return the Monday that starts the week."""
    return F.trunc(truncate_to_day(column), "week")


def truncate_to_month(column: str) -> Column:
    """Return the first day of the month."""
    return F.trunc(truncate_to_day(column), "month")


def truncate_to_run_interval(column: str) -> Column:
    """Return the latest scheduled run time at or before the timestamp."""
    hours = F.hour(column) - F.hour(column) % RUN_HOURS
    return truncate_to_day(column).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), hours
    )


def format_iso_timestamp(column: str) -> Column:
    """Format a timestamp as ISO 8601, including microseconds only when nonzero."""
    fields = (F.hour(column), F.minute(column), F.second(column))
    microseconds = (F.date_part(F.lit("second"), column) % 1 * 1_000_000).cast("int")
    fraction = F.when(
        microseconds > 0, F.format_string(".%06d", microseconds)
    ).otherwise("")
    return F.concat(
        truncate_to_day(column).cast("string"),
        F.format_string("T%02d:%02d:%02d", *fields),
        fraction,
    )


def ntz_to_instant(column: Column) -> Column:
    """Interpret a TIMESTAMP_NTZ as UTC. Watermarks require an instant, and UTC has no daylight saving gaps."""
    return F.timestamp_seconds(
        (column - timestamp_literal(datetime(1970, 1, 1))).cast("decimal(20,6)")
    )


def instant_to_ntz(column: Column) -> Column:
    """Convert an instant to a TIMESTAMP_NTZ in UTC. Inverse of `ntz_to_instant`."""
    return timestamp_literal(datetime(1970, 1, 1)) + F.expr(
        "INTERVAL 1 MICROSECOND"
    ) * F.unix_micros(column)
