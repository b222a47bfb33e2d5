"""Schedule feed: flattening, the merged current schedule and schedule reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.dates import parse_feed_date, season_of
from courtline.functions.text import strip_unicode

POSTPONED = "PPD"


def schedule_entries(schedule_feed: DataFrame) -> DataFrame:
    """One row per game entry of every month block, in feed form plus the parsed date.

    Blocks with a null or empty game list add nothing; repeated entries stay repeated.
    """
    games = schedule_feed.select(
        "season", "published_at", F.inline(F.col("mscd.g"))
    )
    return games.select(
        "season",
        "published_at",
        "gid",
        "gcode",
        "gdte",
        parse_feed_date(F.col("gdte")).alias("game_date"),
        "an",
        "ac",
        "ast",
        "stt",
        F.col("h.tid").alias("home_team_id"),
        F.col("v.tid").alias("visitor_team_id"),
    )


def extract_schedule(schedule_feed: DataFrame) -> DataFrame:
    """Staging schedule rows: game_id, game_code, game_date, arena, city, state."""
    return schedule_entries(schedule_feed).select(
        F.col("gid").alias("game_id"),
        F.col("gcode").alias("game_code"),
        "game_date",
        F.col("an").alias("arena"),
        F.col("ac").alias("city"),
        F.col("ast").alias("state"),
    )


def schedule_date_rejects(schedule_feed: DataFrame) -> DataFrame:
    """Entries whose date text is present but readable in neither accepted form, with their block."""
    return schedule_entries(schedule_feed).filter(
        F.col("gdte").isNotNull() & F.col("game_date").isNull()
    ).select("season", "published_at", "gid", "gcode", "gdte")


def _merge_rank():
    # A postponed listing loses to any other listing of the game; then the latest pull, the later
    # date and the larger code win.  The remaining fields only make the choice deterministic.
    return F.struct(
        (~F.coalesce(F.col("status") == POSTPONED, F.lit(False))).alias("not_postponed"),
        "published_at",
        "game_date",
        "game_code",
        "arena",
        "city",
        "state",
        "home_team_id",
        "visitor_team_id",
        "status",
    )


MERGED_COLUMNS = [
    "game_id",
    "game_code",
    "game_date",
    "arena",
    "city",
    "state",
    "status",
    "home_team_id",
    "visitor_team_id",
    "published_at",
]


def schedule_candidates(schedule_feed: DataFrame) -> DataFrame:
    """Every feed entry in the merged schedule's column form."""
    return schedule_entries(schedule_feed).select(
        F.col("gid").alias("game_id"),
        F.col("gcode").alias("game_code"),
        "game_date",
        F.col("an").alias("arena"),
        F.col("ac").alias("city"),
        F.col("ast").alias("state"),
        F.col("stt").alias("status"),
        "home_team_id",
        "visitor_team_id",
        "published_at",
    )


def merge_schedule(candidates: DataFrame) -> DataFrame:
    """Reduce schedule rows to one current row per game id.

    The winner is a maximum over a fixed ordering, so merging pulls one at a time, in any grouping or
    again, gives the same rows as merging them all at once.  The maximum is a partial aggregate: a game
    listed in many pulls never gathers its rows in one task.
    """
    winner = candidates.groupBy("game_id").agg(
        F.max_by(F.struct(*[c for c in MERGED_COLUMNS if c != "game_id"]), _merge_rank()).alias("w")
    )
    return winner.select("game_id", "w.*").select(*MERGED_COLUMNS)


def schedule_upsert_merge(schedule_feed: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Merge every pull of the feed (and an already stored dimension, if given) by game id."""
    candidates = schedule_candidates(schedule_feed)
    if stored is not None:
        candidates = candidates.unionByName(stored.select(*MERGED_COLUMNS))
    return merge_schedule(candidates)


CHANGE_FIELDS = ["game_code", "game_date", "status", "arena"]


def schedule_changes(schedule_feed: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """What each pull of the feed changed in the merged schedule: games added, and games with other values than before.

    The schedule after a pull is the maximum of all entries up to it, so one running maximum per game, over one row
    for each pull that lists it, gives every state.  With ``stored``, the merged schedule so far, only changes to it
    are returned: pulls that were merged before give no rows.
    """
    pulls = schedule_candidates(schedule_feed).groupBy("game_id", F.col("published_at").alias("pulled_at")).agg(
        F.max(_merge_rank()).alias("best"))
    by_pull = Window.partitionBy("game_id").orderBy("pulled_at")
    states = pulls.withColumn("new", F.max("best").over(by_pull))
    if stored is None:
        states = states.withColumn("old", F.lag("new").over(by_pull))
    else:
        before = stored.select("game_id", _merge_rank().alias("before"))
        states = states.join(before, "game_id", "left").withColumn("new", F.greatest("new", "before"))
        states = states.withColumn("old", F.coalesce(F.lag("new").over(by_pull), "before"))
    same = F.lit(True)
    for name in CHANGE_FIELDS:
        same &= F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}"))
    return states.filter(F.col("old").isNull() | ~same).select(
        F.col("pulled_at").alias("published_at"), "game_id",
        F.when(F.col("old").isNull(), "added").otherwise("changed").alias("change"),
        *[F.col(f"{state}.{name}").alias(f"{state}_{name}") for name in CHANGE_FIELDS for state in ("old", "new")],
    )


def postponed_games(schedule_feed: DataFrame, merged: DataFrame, usable_gids: DataFrame) -> DataFrame:
    """Games ever listed as postponed: first postponed listing, the new listing, and whether played."""
    entries = schedule_entries(schedule_feed)
    original = (
        entries.filter(F.col("stt") == POSTPONED)
        .groupBy("gid")
        .agg(
            F.min_by(
                F.struct("game_date", "gcode"),
                F.struct(F.col("game_date").isNull(), "game_date", "gcode"),
            ).alias("o")
        )
        .select(
            F.col("gid").alias("game_id"),
            F.col("o.game_date").alias("original_date"),
            F.col("o.gcode").alias("original_code"),
        )
    )
    current = merged.select(
        "game_id",
        F.when(~F.coalesce(F.col("status") == POSTPONED, F.lit(False)), F.col("game_date")).alias("new_date"),
        F.when(~F.coalesce(F.col("status") == POSTPONED, F.lit(False)), F.col("game_code")).alias("new_code"),
    )
    played = usable_gids.select(F.col("gid").alias("game_id")).distinct().withColumn("played", F.lit(True))
    return (
        original.join(current, "game_id", "left")
        .join(played, "game_id", "left")
        .select(
            "game_id",
            "original_date",
            "original_code",
            "new_date",
            "new_code",
            F.coalesce(F.col("played"), F.lit(False)).alias("played"),
        )
    )


def arena_game_counts(merged: DataFrame) -> DataFrame:
    """Games per season, arena and city among games that were not left postponed."""
    games = merged.filter(
        ~F.coalesce(F.col("status") == POSTPONED, F.lit(False)) & F.col("game_date").isNotNull()
    ).select(
        season_of(F.col("game_date")).alias("season"),
        strip_unicode(F.col("arena")).alias("arena"),
        strip_unicode(F.col("city")).alias("city"),
        "game_date",
    )
    return games.groupBy("season", "arena", "city").agg(
        F.count("*").alias("games"),
        F.min("game_date").alias("first_game"),
        F.max("game_date").alias("last_game"),
    )


# Cross-check SQL (DuckDB dialect) over the landing tables registered as views; tests compare the
# DataFrame results with it.
EXTRACT_SCHEDULE_SQL = """
WITH games AS (SELECT unnest(mscd.g) AS g FROM schedule_feed)
SELECT g.gid AS game_id, g.gcode AS game_code,
       CASE WHEN regexp_full_match(g.gdte, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(g.gdte, '%Y-%m-%d')::DATE
            WHEN regexp_full_match(g.gdte, '\\d{2}/\\d{2}/\\d{4}') THEN try_strptime(g.gdte, '%m/%d/%Y')::DATE
       END AS game_date,
       g.an AS arena, g.ac AS city, g.ast AS state
FROM games
"""

SCHEDULE_UPSERT_MERGE_SQL = """
WITH games AS (SELECT published_at, unnest(mscd.g) AS g FROM schedule_feed),
entries AS (
  SELECT g.gid AS game_id, g.gcode AS game_code,
         CASE WHEN regexp_full_match(g.gdte, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(g.gdte, '%Y-%m-%d')::DATE
              WHEN regexp_full_match(g.gdte, '\\d{2}/\\d{2}/\\d{4}') THEN try_strptime(g.gdte, '%m/%d/%Y')::DATE
         END AS game_date,
         g.an AS arena, g.ac AS city, g.ast AS state, g.stt AS status,
         g.h.tid AS home_team_id, g.v.tid AS visitor_team_id, published_at
  FROM games),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY coalesce(status = 'PPD', false),
         published_at DESC, game_date DESC NULLS LAST, game_code DESC NULLS LAST) AS rn
  FROM entries)
SELECT game_id, game_code, game_date, arena, city, state, status, home_team_id, visitor_team_id, published_at
FROM ranked WHERE rn = 1
"""

ARENA_GAME_COUNTS_SQL = """
WITH merged AS (""" + SCHEDULE_UPSERT_MERGE_SQL + """),
games AS (
  SELECT CASE WHEN month(game_date) >= 8 THEN year(game_date) ELSE year(game_date) - 1 END AS season,
         regexp_replace(arena, '^\\s+|\\s+$', '', 'g') AS arena,
         regexp_replace(city, '^\\s+|\\s+$', '', 'g') AS city, game_date
  FROM merged WHERE coalesce(status <> 'PPD', true) AND game_date IS NOT NULL)
SELECT season, arena, city, count(*) AS games, min(game_date) AS first_game, max(game_date) AS last_game
FROM games GROUP BY ALL
"""
