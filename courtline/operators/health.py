"""Fetch health reports over the landed documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.dates import game_code_date, utc_date
from courtline.sources.documents import REASON_EMPTY, REASON_STATUS, REASON_UNPARSABLE


def fetch_health_daily(statuses: DataFrame) -> DataFrame:
    """Per UTC fetch date: volume, usable, failed, empty and unparsable fetches, games touched and refetches.

    ``statuses`` has the status of every fetch and the ``digest`` of its body.  A refetch is a usable fetch whose body equals an earlier usable fetch's body for the same game.
    Bodies are compared by SHA-256 digest.  Instead of joining every fetch back to the first copy (which
    would gather a heavily refetched game in one task), copies are counted per (game, digest, date) and
    the first copy's date is found per (game, digest): both are partial aggregates.
    """
    dated = statuses.withColumn("fetch_date", utc_date(F.col("fetched_at")))
    daily = dated.groupBy("fetch_date").agg(
        F.count("*").alias("fetches"),
        F.count_if("ok").alias("usable"),
        F.count_if(F.col("reason") == REASON_STATUS).alias("bad_status"),
        F.count_if(F.col("reason") == REASON_EMPTY).alias("empty"),
        F.count_if(F.col("reason") == REASON_UNPARSABLE).alias("unparsable"),
        F.count_distinct("gid").alias("games"),
    )
    usable = dated.filter("ok")
    first_copy = usable.groupBy("gid", "digest").agg(
        F.min_by("fetch_date", F.struct("fetched_at", "doc_id")).alias("first_date")
    )
    copies = usable.groupBy("gid", "digest", "fetch_date").agg(F.count("*").alias("copies"))
    refetch = copies.join(first_copy, ["gid", "digest"]).select(
        "fetch_date",
        (F.col("copies") - F.when(F.col("fetch_date") == F.col("first_date"), 1).otherwise(0)).alias("refetches"),
    ).groupBy("fetch_date").agg(F.sum("refetches").cast("bigint").alias("refetches"))
    return daily.join(refetch, "fetch_date", "left").select(
        "fetch_date", "fetches", "usable", "bad_status", "empty", "unparsable", "games",
        F.coalesce(F.col("refetches"), F.lit(0)).cast("bigint").alias("refetches"),
    )


def late_documents_report(parsed: DataFrame, max_days: int = 2) -> DataFrame:
    usable = parsed.filter("ok").select(
        "doc_id", "gid", game_code_date(F.col("gcode")).alias("game_date"), "fetched_at"
    ).filter(F.col("game_date").isNotNull())
    late = usable.withColumn("days_late", F.datediff(utc_date(F.col("fetched_at")), F.col("game_date")).cast("int"))
    return late.filter(F.col("days_late") > max_days)
