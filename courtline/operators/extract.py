"""Flattening of the four feeds into staging rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.text import blank_as_null_text
from courtline.operators.documents import document_plays, final_documents, final_documents_from_landing
from courtline.operators.schedule import schedule_entries

#: Outcomes of staged rows; other modules add more reasons why rows are left out.
LOADED, BAD_TRICODE = "loaded", "bad tricode"

STAGING_PLAY_COLUMNS = [
    "description",
    "game_code",
    "event_type",
    "locX",
    "locY",
    "make_type",
    "player_id",
    "team_id",
]

STAGING_PLAYER_COLUMNS = [
    "first_name",
    "last_name",
    "player_id",
    "team_id",
    "jersey",
    "isActive",
    "position",
    "height_feet",
    "height_inches",
    "weight_pound",
    "date_of_birth",
    "college_name",
    "country",
    "draft_team_id",
    "draft_pick_num",
    "draft_round",
    "draft_season_year",
]

STAGING_TEAM_COLUMNS = [
    "team_id",
    "is_franchise",
    "city",
    "full_name",
    "tricode",
    "nickname",
    "conference_name",
    "division_name",
]


def scheduled_final_documents(
    parsed: DataFrame, schedule_feed: DataFrame, status: DataFrame | None = None
) -> DataFrame:
    """Final documents of the games listed anywhere in the schedule feed."""
    listed = schedule_entries(schedule_feed).select("gid")
    return final_documents(parsed, listed, status)


def scheduled_final_documents_from_landing(documents: DataFrame, schedule_feed: DataFrame) -> DataFrame:
    """Final documents of scheduled games, parsing only those documents' bodies in full."""
    return final_documents_from_landing(documents, schedule_entries(schedule_feed).select("gid"))


def extract_plays_from_landing(documents: DataFrame, schedule_feed: DataFrame) -> DataFrame:
    """Staging plays (with ``gid``) straight from landed fetches."""
    return staging_plays(document_plays(scheduled_final_documents_from_landing(documents, schedule_feed)))


def staging_plays(plays: DataFrame) -> DataFrame:
    """Staging play columns from document plays; keeps ``gid`` for writing plays grouped by game."""
    return plays.select(
        "gid",
        F.col("de").alias("description"),
        F.col("gcode").alias("game_code"),
        F.col("etype").cast("string").alias("event_type"),
        "locX",
        "locY",
        F.col("mtype").cast("string").alias("make_type"),
        F.col("pid").cast("string").alias("player_id"),
        F.col("tid").cast("string").alias("team_id"),
    )


def extract_plays(parsed: DataFrame, schedule_feed: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """Staging plays of every scheduled game's final usable document, with ``gid`` kept for grouping."""
    return staging_plays(document_plays(scheduled_final_documents(parsed, schedule_feed, status)))


def extract_players(player_feed: DataFrame, season: int) -> DataFrame:
    """Seventeen staging text columns of one season's player feed; blank text becomes 'null'."""
    rows = player_feed.filter(F.col("season") == season)
    text = {
        "first_name": F.col("first_name"),
        "last_name": F.col("last_name"),
        "player_id": F.col("person_id"),
        "team_id": F.col("team_id"),
        "jersey": F.col("jersey"),
        "isActive": F.when(F.col("is_active"), F.lit("True")).when(~F.col("is_active"), F.lit("False")),
        "position": F.col("pos"),
        "height_feet": F.col("height_feet"),
        "height_inches": F.col("height_inches"),
        "weight_pound": F.col("weight_pounds"),
        "date_of_birth": F.col("date_of_birth_utc"),
        "college_name": F.col("college_name"),
        "country": F.col("country"),
        "draft_team_id": F.col("draft.team_id"),
        "draft_pick_num": F.col("draft.pick_num"),
        "draft_round": F.col("draft.round_num"),
        "draft_season_year": F.col("draft.season_year"),
    }
    return rows.select(*[blank_as_null_text(text[name]).alias(name) for name in STAGING_PLAYER_COLUMNS])


def _teams_with_trimmed_tricode(team_feed: DataFrame) -> DataFrame:
    return team_feed.select(
        "team_id",
        "is_franchise",
        "city",
        "full_name",
        F.regexp_replace("tricode", r" +$", "").alias("tricode"),
        "nickname",
        F.col("conf_name").alias("conference_name"),
        F.col("div_name").alias("division_name"),
    )


def team_outcomes(team_feed: DataFrame) -> DataFrame:
    """Staging teams with their ``outcome``: rows whose tricode is not three characters after dropping trailing blanks
    are left out."""
    valid = F.coalesce(F.length("tricode") == 3, F.lit(False))
    return _teams_with_trimmed_tricode(team_feed).withColumn("outcome", F.when(valid, LOADED).otherwise(BAD_TRICODE))


def team_tricode_rejects(team_feed: DataFrame) -> DataFrame:
    """Team rows left out of the staging teams because of their tricode."""
    return team_outcomes(team_feed).filter(F.col("outcome") == BAD_TRICODE).drop("outcome")


def extract_teams(team_feed: DataFrame) -> DataFrame:
    """Staging teams, without those that :func:`team_outcomes` leaves out."""
    return team_outcomes(team_feed).filter(F.col("outcome") == LOADED).drop("outcome")


# Cross-check SQL (DuckDB dialect) over the landing tables registered as views; tests compare the
# DataFrame results with it.
EXTRACT_TEAMS_SQL = """
SELECT team_id, is_franchise, city, full_name, rtrim(tricode, ' ') AS tricode, nickname,
       conf_name AS conference_name, div_name AS division_name
FROM team_feed
WHERE length(rtrim(tricode, ' ')) = 3
"""


def _blank_as_null_sql(expr: str) -> str:
    # RE2 has no Unicode \s; the class adds Unicode separators, vertical tab and next-line.
    return f"CASE WHEN regexp_full_match({expr}, '[\\s\\p{{Z}}\\x{{0B}}\\x{{85}}]*') THEN 'null' ELSE {expr} END"


EXTRACT_PLAYERS_SQL = "SELECT " + ",\n       ".join(
    f"{_blank_as_null_sql(expr)} AS {name}"
    for name, expr in [
        ("first_name", "first_name"),
        ("last_name", "last_name"),
        ("player_id", "person_id"),
        ("team_id", "team_id"),
        ("jersey", "jersey"),
        ("isActive", "CASE WHEN is_active THEN 'True' WHEN NOT is_active THEN 'False' END"),
        ("position", "pos"),
        ("height_feet", "height_feet"),
        ("height_inches", "height_inches"),
        ("weight_pound", "weight_pounds"),
        ("date_of_birth", "date_of_birth_utc"),
        ("college_name", "college_name"),
        ("country", "country"),
        ("draft_team_id", "draft.team_id"),
        ("draft_pick_num", "draft.pick_num"),
        ("draft_round", "draft.round_num"),
        ("draft_season_year", "draft.season_year"),
    ]
) + "\nFROM player_feed WHERE season = 2024"
