"""Date expressions for feed text and game codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_feed_date(text: Column) -> Column:
    """Read schedule date text written as YYYY-MM-DD or MM/DD/YYYY; anything else, or no date, is null."""
    iso = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    us = F.when(text.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(text, "MM/dd/yyyy"))
    return F.coalesce(iso, us)


def game_code_date(gcode: Column) -> Column:
    """The date a game code starts with ("YYYYMMDD/VVVHHH"); null when it does not start with a valid date."""
    head = F.substring(gcode, 1, 8)
    return F.when(head.rlike(r"^\d{8}$"), F.try_to_date(head, "yyyyMMdd"))


def season_of(date: Column) -> Column:
    """Season start year of a game date: seasons run from August to the following July."""
    return F.when(F.month(date) >= 8, F.year(date)).otherwise(F.year(date) - 1).cast("int")


def clock_seconds(clock: Column) -> Column:
    """Seconds left in the period from a "MM:SS" clock; null when the text is not of that form."""
    pattern = r"^\s*(\d+):(\d+(?:\.\d+)?)\s*$"
    minutes = F.regexp_extract(clock, pattern, 1)
    seconds = F.regexp_extract(clock, pattern, 2)
    return F.when(minutes != "", minutes.cast("double") * 60 + seconds.cast("double"))


def utc_date(timestamp: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / 86_400_000_000).cast("int"))
