"""Star-schema loads: schedule, team and player dimensions and the play fact, and what becomes of each staged row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from courtline.operators.extract import LOADED, STAGING_PLAY_COLUMNS, STAGING_PLAYER_COLUMNS, STAGING_TEAM_COLUMNS

SCHEDULE_DIM_COLUMNS = ["game_code", "game_date", "arena", "city", "state"]
FACT_COLUMNS = [
    "pk_id",
    "game_code",
    "game_date",
    "description",
    "event_type",
    "locX",
    "locY",
    "make_type",
    "player_id",
    "team_id",
]

#: Why staged rows are left out of a final table.
NO_SCHEDULE_ROW, NO_GAME_DATE = "no schedule row", "null game date"
NO_GAME_CODE, NO_PLAYER_ID = "null game code", "null player id"

#: File options of the stored fact: reads of one player skip the row groups that the player is not in.
FACT_FILES = {"parquet.bloom.filter.enabled#player_id": "true", "parquet.bloom.filter.expected.ndv#player_id": "10000"}


def schedule_dim(staging_schedule: DataFrame) -> DataFrame:
    """Schedule dimension rows: the staging schedule without game_id, null codes left out."""
    return staging_schedule.filter(F.col("game_code").isNotNull()).select(*SCHEDULE_DIM_COLUMNS)


def team_dim(staging_teams: DataFrame) -> DataFrame:
    return staging_teams.select(*STAGING_TEAM_COLUMNS)


def player_dim(staging_players: DataFrame) -> DataFrame:
    """Player dimension rows: the staging players with a player id, copied unchanged."""
    return staging_players.filter(F.col("player_id").isNotNull()).select(*STAGING_PLAYER_COLUMNS)


def fact_pairs(staging_plays: DataFrame, staging_schedule: DataFrame, keep_undated: bool = False) -> DataFrame:
    """Every (play, schedule row) pair with equal game code and a schedule date, without a key yet.

    A code listed k times yields each of its plays k times, as an inner join on the code does.  With
    ``keep_undated`` pairs with an undated schedule row are kept (to count what the load drops).
    """
    dated = F.col("game_date").isNotNull() | F.lit(keep_undated)
    schedule = staging_schedule.filter(F.col("game_code").isNotNull() & dated).select("game_code", "game_date")
    return staging_plays.join(schedule, "game_code", "inner").select(
        "game_code", "game_date", *[c for c in STAGING_PLAY_COLUMNS if c != "game_code"]
    )


def with_surrogate_key(pairs: DataFrame, start: int = 0) -> DataFrame:
    """Cluster fact rows by game date and give each a unique bigint ``pk_id`` of at least ``start``.

    Adaptive execution brings each date's rows together in partitions of an even size, which is also the layout that
    the fact is stored in; ``monotonically_increasing_id`` then numbers them without another shuffle or a single-task
    global numbering.
    """
    order = ["game_date", "game_code", "description", "event_type", "locX", "locY",
             "make_type", "player_id", "team_id"]
    clustered = pairs.hint("rebalance", "game_date").sortWithinPartitions(*order)
    return clustered.withColumn("pk_id", F.monotonically_increasing_id() + F.lit(start)).select(*FACT_COLUMNS)


def play_fact(staging_plays: DataFrame, staging_schedule: DataFrame, start: int = 0) -> DataFrame:
    """The play fact: staging plays joined to dated schedule rows, keyed and clustered by date."""
    return with_surrogate_key(fact_pairs(staging_plays, staging_schedule), start)


# --- what becomes of staged rows ------------------------------------------------------------------


def play_outcomes(staging_plays: DataFrame, staging_schedule: DataFrame) -> DataFrame:
    """Each staged play once, with the dates of its code's schedule rows (``dates``) and its ``outcome``."""
    listed = staging_schedule.filter(F.col("game_code").isNotNull()).groupBy("game_code").agg(F.collect_list("game_date").alias("dates"))
    outcome = F.when(F.col("dates").isNull(), NO_SCHEDULE_ROW).when(F.size("dates") == 0, NO_GAME_DATE).otherwise(LOADED)
    return staging_plays.join(listed, "game_code", "left").withColumn("outcome", outcome)


def dated_plays(loaded: DataFrame) -> DataFrame:
    """Fact rows without a key from loaded plays of :func:`play_outcomes`, one for each date."""
    return loaded.select(F.explode("dates").alias("game_date"), *STAGING_PLAY_COLUMNS)


def key_outcomes(rows: DataFrame, key: str, reason: str) -> DataFrame:
    """``rows`` with their ``outcome``: those with a null key are left out for ``reason``."""
    return rows.withColumn("outcome", F.when(F.col(key).isNull(), reason).otherwise(LOADED))


def write_loaded(
    marked: DataFrame, reasons: tuple[str, ...], write: Callable[[DataFrame], DataFrame], left_out: str, copies: Column | None = None
) -> list[tuple[str, int, int]]:
    """Write the loaded rows of ``marked`` and count all its outcomes in the same pass.

    ``write`` stores rows and returns them as stored; ``copies`` tells how many rows a loaded one becomes, one by
    default.  Rows with another outcome go to the folder ``left_out``, which takes a second pass only if there are any.
    Returns (outcome, staged rows, final rows) for each outcome.
    """
    seen, loaded = Observation(), F.col("outcome") == LOADED
    copies = F.lit(1) if copies is None else copies
    counted = marked.observe(seen, F.sum(F.when(loaded, copies).otherwise(0)).alias("final"), *[
        F.count_if(F.col("outcome") == name).alias(name) for name in (LOADED, *reasons)])
    final = write(counted.filter(loaded)).count()
    counts = {name: count or 0 for name, count in seen.get.items()}
    if counts.get("final", 0) != final:
        # A task that ran again after an executor was lost has counted its rows twice.
        counts = {row["outcome"]: row["count"] for row in marked.groupBy("outcome").count().collect()}
    others = marked.filter(~loaded) if any(counts.get(name) for name in reasons) else marked.limit(0)
    others.write.mode("overwrite").parquet(left_out)
    return [(name, counts.get(name, 0), final if name == LOADED else 0) for name in (LOADED, *reasons)]
