"""Extract, load and check jobs of the star schema, each computed from the landing tables.

Every function takes ``(spark, landing_dir)`` and returns a DataFrame plan; nothing is collected to the
driver.  The nightly job in :mod:`courtline.plans.nightly` runs the same steps with staging files and
stored tables in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import checks, extract, load, schedule
from courtline.operators.documents import final_documents_from_landing
from courtline.sources import landing
from courtline.sources.documents import fetch_status, parse_documents

DEFAULT_SEASON = 2024


def parsed_documents(spark: SparkSession, landing_dir: str) -> DataFrame:
    return parse_documents(landing.read_documents(spark, landing_dir))


def fetch_statuses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Usability and reason of every fetch from the cheap status parse."""
    return fetch_status(landing.read_documents(spark, landing_dir))


# --- extracts -----------------------------------------------------------------------------------


def extract_schedule(spark: SparkSession, landing_dir: str) -> DataFrame:
    return schedule.extract_schedule(landing.read_schedule_feed(spark, landing_dir))


def extract_plays(spark: SparkSession, landing_dir: str) -> DataFrame:
    plays = extract.extract_plays_from_landing(
        landing.read_documents(spark, landing_dir), landing.read_schedule_feed(spark, landing_dir)
    )
    return plays.select(*extract.STAGING_PLAY_COLUMNS)


def extract_players(spark: SparkSession, landing_dir: str, season: int = DEFAULT_SEASON) -> DataFrame:
    return extract.extract_players(landing.read_player_feed(spark, landing_dir), season)


def extract_teams(spark: SparkSession, landing_dir: str) -> DataFrame:
    return extract.extract_teams(landing.read_team_feed(spark, landing_dir))


# --- loads --------------------------------------------------------------------------------------


def load_schedule_dim(spark: SparkSession, landing_dir: str) -> DataFrame:
    return load.schedule_dim(extract_schedule(spark, landing_dir))


def load_team_dim(spark: SparkSession, landing_dir: str) -> DataFrame:
    return load.team_dim(extract_teams(spark, landing_dir))


def load_player_dim(spark: SparkSession, landing_dir: str, season: int = DEFAULT_SEASON) -> DataFrame:
    return load.player_dim(extract_players(spark, landing_dir, season))


def load_play_fact(spark: SparkSession, landing_dir: str) -> DataFrame:
    return load.play_fact(extract_plays(spark, landing_dir), extract_schedule(spark, landing_dir))


# --- checks -------------------------------------------------------------------------------------


def duplicate_player_ids(spark: SparkSession, landing_dir: str, season: int = DEFAULT_SEASON) -> DataFrame:
    return checks.duplicate_keys(load_player_dim(spark, landing_dir, season), "player_id")


def duplicate_team_ids(spark: SparkSession, landing_dir: str) -> DataFrame:
    return checks.duplicate_keys(load_team_dim(spark, landing_dir), "team_id")


def duplicate_game_codes(spark: SparkSession, landing_dir: str) -> DataFrame:
    return checks.duplicate_keys(load_schedule_dim(spark, landing_dir), "game_code", distinct_dates="game_date")


def fact_row_count_check(spark: SparkSession, landing_dir: str, fail_on_check: bool = False) -> DataFrame:
    """Fact row count and whether it exceeds ten; counting needs no surrogate keys, so none are made.

    With ``fail_on_check`` a fact that is too small raises :class:`courtline.operators.checks.DataCheckFailed`.
    """
    pairs = load.fact_pairs(extract_plays(spark, landing_dir), extract_schedule(spark, landing_dir))
    result = checks.fact_row_count(pairs)
    if fail_on_check:
        row = result.first()
        if not row["passed"]:
            raise checks.DataCheckFailed(f"the play fact has only {row['fact_rows']} rows")
    return result


def run_data_checks(spark: SparkSession, landing_dir: str, season: int = DEFAULT_SEASON) -> DataFrame:
    pairs = load.fact_pairs(extract_plays(spark, landing_dir), extract_schedule(spark, landing_dir))
    return checks.data_checks(
        load_player_dim(spark, landing_dir, season),
        load_team_dim(spark, landing_dir),
        load_schedule_dim(spark, landing_dir),
        pairs,
    )


def not_null_violations(spark: SparkSession, landing_dir: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Nulls in declared not-null columns, over the loads without their own null filters."""
    staging_schedule = extract_schedule(spark, landing_dir)
    pairs = load.fact_pairs(extract_plays(spark, landing_dir), staging_schedule, keep_undated=True)
    return checks.not_null_counts(
        [
            # Keys are numbered without the sort that the stored fact gets.
            ("play_fact", pairs.select("game_date", F.monotonically_increasing_id().alias("pk_id")), ["pk_id", "game_date"]),
            ("schedule_dim", staging_schedule, ["game_code"]),
            ("team_dim", extract_teams(spark, landing_dir), ["team_id"]),
            ("player_dim", extract_players(spark, landing_dir, season), ["player_id"]),
        ]
    )


def orphan_foreign_keys(spark: SparkSession, landing_dir: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Key values of the fact and the player dimension that the tables they refer to lack."""
    fact = load.fact_pairs(extract_plays(spark, landing_dir), extract_schedule(spark, landing_dir))
    to_schedule, to_players = "fact.game_code->schedule", "fact.player_id->players"
    to_teams, players_to_teams = "fact.team_id->teams", "players.team_id->teams"
    return checks.orphans([
        checks.Keys(fact, refers={to_schedule: "game_code", to_players: "player_id", to_teams: "team_id"}),
        checks.Keys(load_schedule_dim(spark, landing_dir), referred={to_schedule: "game_code"}),
        checks.Keys(load_player_dim(spark, landing_dir, season), {players_to_teams: "team_id"}, {to_players: "player_id"}),
        checks.Keys(load_team_dim(spark, landing_dir), referred={to_teams: "team_id", players_to_teams: "team_id"}),
    ])


# --- document health ----------------------------------------------------------------------------


def quarantine_bad_documents(spark: SparkSession, landing_dir: str) -> DataFrame:
    parsed = fetch_statuses(spark, landing_dir)
    return parsed.filter(~F.col("ok")).select(
        "doc_id", "gid", "fetched_at", "status", "reason", "body_chars"
    )


def schedule_upsert_merge(spark: SparkSession, landing_dir: str) -> DataFrame:
    return schedule.schedule_upsert_merge(landing.read_schedule_feed(spark, landing_dir))


def missing_games_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Merged, not-postponed games with no usable fetch, with their fetch count and last status."""
    merged = schedule_upsert_merge(spark, landing_dir).filter(
        ~F.coalesce(F.col("status") == schedule.POSTPONED, F.lit(False))
    )
    parsed = fetch_statuses(spark, landing_dir)
    fetches = parsed.groupBy("gid").agg(
        F.count("*").alias("fetches"),
        F.count_if("ok").alias("usable_fetches"),
        F.max_by("status", F.struct("fetched_at", "doc_id")).alias("last_status"),
    )
    joined = merged.join(fetches, merged["game_id"] == fetches["gid"], "left")
    return joined.filter(F.coalesce(F.col("usable_fetches"), F.lit(0)) == 0).select(
        "game_id",
        "game_code",
        "game_date",
        F.coalesce(F.col("fetches"), F.lit(0)).cast("bigint").alias("fetches"),
        "last_status",
    )


def unscheduled_documents(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Final usable documents whose gid, or else whose game code, the schedule feed never lists."""
    entries = schedule.schedule_entries(landing.read_schedule_feed(spark, landing_dir))
    finals = final_documents_from_landing(landing.read_documents(spark, landing_dir))
    listed_gids = entries.select("gid").filter(F.col("gid").isNotNull()).distinct().withColumn("_gid_listed", F.lit(True))
    listed_codes = entries.select(F.col("gcode")).filter(F.col("gcode").isNotNull()).distinct() \
        .withColumn("_code_listed", F.lit(True))
    plays = F.aggregate(
        "periods",
        F.lit(0).cast("bigint"),
        lambda acc, period: acc + F.coalesce(F.when(period["pla"].isNotNull(), F.size(period["pla"])), F.lit(0)),
    )
    flagged = (
        finals.select("gid", "gcode", "fetched_at", plays.alias("plays"))
        .join(listed_gids, "gid", "left")
        .join(listed_codes, "gcode", "left")
        .withColumn(
            "reason",
            F.when(F.col("_gid_listed").isNull(), F.lit("gid")).when(F.col("_code_listed").isNull(), F.lit("gcode")),
        )
        .filter(F.col("reason").isNotNull())
    )
    return flagged.select(
        F.col("gid").alias("game_id"), F.col("gcode").alias("game_code"), "fetched_at", "reason", "plays"
    )
