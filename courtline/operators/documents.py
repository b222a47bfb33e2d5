"""Choosing each game's final document and flattening it into plays.

A game may be fetched many times (one game in the feed is refetched by a poller and holds a large
share of all fetches).  The choice of the final fetch therefore runs on the narrow columns only
(gid, fetched_at, doc_id) as a partial aggregate, so no task ever gathers all fetches of one game;
the chosen ids then select whole documents with a semi join on the unique doc_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.dates import game_code_date, season_of
from courtline.session import stored_once
from courtline.sources.documents import PLAY_FIELDS, fetch_status, parse_documents


def usable(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("ok"))


def latest_fetch_ids(candidates: DataFrame) -> DataFrame:
    """Per gid, the doc_id of the fetch with the latest fetched_at, ties to the larger doc_id."""
    return candidates.groupBy("gid").agg(
        F.max_by("doc_id", F.struct("fetched_at", "doc_id")).alias("doc_id")
    )


def final_documents(
    parsed: DataFrame, listed_gids: DataFrame | None = None, status: DataFrame | None = None
) -> DataFrame:
    """The final usable document of every gid, restricted to ``listed_gids`` (a frame with ``gid``) if given.

    ``status`` (from :func:`courtline.sources.documents.fetch_status` over the same fetches) makes the
    choice from the cheap status parse instead of the full documents.

    The choice is stored first: with its size known, whole documents are only moved for the join if it is large.
    """
    candidates = usable(status if status is not None else parsed).select("gid", "fetched_at", "doc_id")
    if listed_gids is not None:
        candidates = candidates.join(listed_gids.select("gid"), "gid", "left_semi")
    chosen = stored_once(latest_fetch_ids(candidates), "final-fetches")
    return usable(parsed).join(chosen, ["gid", "doc_id"], "left_semi")


def final_documents_from_landing(documents: DataFrame, listed_gids: DataFrame | None = None) -> DataFrame:
    """Parse only the final document of every gid from landed fetches.

    The choice runs on the cheap status parse; landed rows are then narrowed to the chosen doc_ids with a
    semi join (the chosen ids are small next to the bodies) and only those bodies get the full parse.
    """
    candidates = usable(fetch_status(documents)).select("gid", "fetched_at", "doc_id")
    if listed_gids is not None:
        candidates = candidates.join(listed_gids.select("gid"), "gid", "left_semi")
    chosen = latest_fetch_ids(candidates)
    return parse_documents(documents.join(chosen, ["gid", "doc_id"], "left_semi"))


def document_plays(documents: DataFrame) -> DataFrame:
    """One row per play record of each document, with its position in document order.

    ``period_idx`` and ``play_idx`` are the array positions, so (period_idx, play_idx) orders plays as
    the document lists them, and identical plays stay distinct rows.
    """
    periods = documents.select(
        "doc_id", "gid", "gcode", "fetched_at", F.posexplode("periods").alias("period_idx", "period")
    )
    plays = periods.select(
        "doc_id",
        "gid",
        "gcode",
        "fetched_at",
        "period_idx",
        F.col("period.p").alias("p"),
        F.posexplode("period.pla").alias("play_idx", "play"),
    )
    return plays.select(
        "doc_id", "gid", "gcode", "fetched_at", "period_idx", "play_idx", "p",
        *[F.col(f"play.{name}").alias(name) for name, _ in PLAY_FIELDS],
    )


def document_periods(documents: DataFrame) -> DataFrame:
    """One row per period listed in each document, plays or not."""
    return documents.select(
        "doc_id", "gid", F.posexplode("periods").alias("period_idx", "period")
    ).select("doc_id", "gid", "period_idx", F.col("period.p").alias("p"))


def game_plays(final_docs: DataFrame, merged_schedule: DataFrame) -> DataFrame:
    """Plays of final documents with game context: date and season from the game code, home and
    visitor team ids from the merged schedule row of the gid."""
    teams = merged_schedule.select(
        F.col("game_id").alias("gid"), "home_team_id", "visitor_team_id"
    )
    plays = document_plays(final_docs)
    game_date = game_code_date(F.col("gcode"))
    return (
        plays.join(teams, "gid", "left")
        .withColumn("game_date", game_date)
        .withColumn("season", season_of(F.col("game_date")))
        .withColumnRenamed("gid", "game_id")
    )
