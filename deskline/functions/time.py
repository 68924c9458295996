"""UTC timestamp literals that do not depend on the Python process zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)


def utc(value: dt.datetime) -> dt.datetime:
    """Read a naive datetime as UTC; an aware one is converted to UTC."""
    return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)


def ts_lit(value: dt.datetime) -> Column:
    """A timestamp literal for the UTC instant ``value``."""
    return F.lit(utc(value))


def start_of_day(value: dt.datetime) -> dt.datetime:
    v = utc(value)
    return v.replace(hour=0, minute=0, second=0, microsecond=0)
