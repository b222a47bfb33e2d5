"""Player feed analytics: versioned history, roster moves, draft classes, typed attributes and name search."""

from __future__ import annotations

import unicodedata
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.text import collapse_space, full_name, normalize_name, strip_or_null

TRACKED = ["team_id", "jersey", "pos", "is_active"]
RECORD_FIELDS = ["first_name", "last_name", "team_id", "jersey", "pos", "is_active", "height_feet", "height_inches",
                 "weight_pounds", "date_of_birth_utc", "college_name", "country", "draft"]


def season_records(player_feed: DataFrame) -> DataFrame:
    """One record per person and season: exact repeats count once, and among differing records the one
    with the greatest jersey text (null lowest) wins, then the greatest team id.  The remaining fields
    only make the choice deterministic."""
    rank = F.struct("jersey", "team_id", "pos", "is_active", "first_name", "last_name", "published_at",
                    "height_feet", "height_inches", "weight_pounds", "date_of_birth_utc", "college_name", "country")
    chosen = player_feed.groupBy("person_id", "season").agg(
        F.max_by(F.struct(*RECORD_FIELDS), rank).alias("r")
    )
    return chosen.select("person_id", "season", "r.*")


def latest_records(player_feed: DataFrame) -> DataFrame:
    """Per person, the chosen record of the latest listed season."""
    records = season_records(player_feed)
    latest = records.groupBy("person_id").agg(
        F.max_by(F.struct(*[c for c in records.columns if c != "person_id"]), F.col("season")).alias("r")
    )
    return latest.select("person_id", "r.*")


NAMES = ["first_name", "last_name"]
HISTORY_COLUMNS = ["person_id", "valid_from", "valid_to", *TRACKED, *NAMES, "is_current"]


def _season_intervals(player_feed: DataFrame) -> DataFrame:
    """Each person's record of each season, valid for that season alone."""
    season = F.col("season")
    return season_records(player_feed).select("person_id", season.alias("valid_from"), season.alias("valid_to"), *TRACKED, *NAMES)


def _joined_intervals(intervals: DataFrame) -> DataFrame:
    """Versions from disjoint intervals: those that follow on one another with the same tracked values become one."""
    by_time = Window.partitionBy("person_id").orderBy("valid_from")
    follows = F.lag("valid_to").over(by_time).eqNullSafe(F.col("valid_from") - 1)
    for name in TRACKED:
        follows = follows & F.lag(name).over(by_time).eqNullSafe(F.col(name))
    numbered = intervals.withColumn("version", F.sum((~follows).cast("int")).over(by_time)).withColumn(
        "latest", F.max("valid_to").over(Window.partitionBy("person_id")))
    versions = numbered.groupBy("person_id", "version").agg(
        F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"),
        F.max_by(F.struct(*TRACKED, *NAMES), "valid_to").alias("last"), F.first("latest").alias("latest"))
    return versions.select("person_id", "valid_from", "valid_to", "last.*", (F.col("valid_to") == F.col("latest")).alias("is_current"))


def player_history_scd2(player_feed: DataFrame) -> DataFrame:
    """Versioned player dimension: a new version on any change of team, jersey, position or active flag,
    or after a skipped season."""
    return _joined_intervals(_season_intervals(player_feed))


def merge_into_history(player_feed: DataFrame, history: DataFrame | None) -> DataFrame:
    """A stored history with the seasons of a player feed merged in.

    Seasons may arrive in any order: one that fills a gap joins the versions on both sides if the tracked values are the
    same.  A person's seasons that the history already covers are left as they are, so merging a feed again changes
    nothing.
    """
    if history is None:
        return player_history_scd2(player_feed)
    known = history.select("person_id", F.explode(F.sequence("valid_from", "valid_to")).alias("valid_from"))
    new = _season_intervals(player_feed).join(known, ["person_id", "valid_from"], "left_anti")
    return _joined_intervals(history.drop("is_current").unionByName(new))


def _team_or_none(team: str):
    return F.when(F.col(team).isNotNull() & (F.col(team) != ""), F.col(team))


def roster_changes_between_seasons(player_feed: DataFrame) -> DataFrame:
    """Players who joined, left or stayed per team and season, against the previous season's feed."""
    records = season_records(player_feed).select("person_id", "season", _team_or_none("team_id").alias("team"))
    seasons = player_feed.select("season").distinct()
    first_season = player_feed.select(F.min("season")).first()[0]
    now = records.select("person_id", "season", F.col("team").alias("team_now"))
    before = records.select("person_id", (F.col("season") + 1).alias("season"), F.col("team").alias("team_before"))
    pairs = now.join(before, ["person_id", "season"], "full").join(seasons, "season", "left_semi").filter(
        F.col("season") > F.lit(first_season)
    )
    contributions = F.array(
        F.when(F.col("team_now").isNotNull(), F.struct(
            F.col("team_now").alias("team_id"), F.lit(1).alias("roster"),
            (~F.col("team_before").eqNullSafe(F.col("team_now"))).cast("int").alias("joined"), F.lit(0).alias("left_team"),
        )),
        F.when(F.col("team_before").isNotNull() & ~F.col("team_before").eqNullSafe(F.col("team_now")), F.struct(
            F.col("team_before").alias("team_id"), F.lit(0).alias("roster"), F.lit(0).alias("joined"),
            F.lit(1).alias("left_team"),
        )),
    )
    exploded = pairs.select("season", F.explode(F.filter(contributions, lambda c: c.isNotNull())).alias("c"))
    return exploded.groupBy("season", "c.team_id").agg(
        F.sum("c.roster").cast("bigint").alias("roster"),
        F.sum("c.joined").cast("bigint").alias("joined"),
        F.sum("c.left_team").cast("bigint").alias("left_team"),
    ).select("season", "team_id", "roster", "joined", "left_team")


def _digits_as_int(c):
    stripped = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.when(stripped.rlike(r"^[0-9]+$"), stripped.try_cast("int"))


def draft_class_summary(player_feed: DataFrame) -> DataFrame:
    latest = latest_records(player_feed).select(
        _digits_as_int(F.col("draft.season_year")).alias("draft_year"),
        _digits_as_int(F.col("draft.round_num")).alias("draft_round"),
        _digits_as_int(F.col("draft.pick_num")).alias("pick"),
        "is_active",
    )
    return latest.groupBy("draft_year", "draft_round").agg(
        F.count("*").alias("players"),
        F.count_if(F.coalesce(F.col("is_active"), F.lit(False))).alias("active_players"),
        F.avg("pick").alias("avg_pick"),
    )


def player_measurements_clean(player_feed: DataFrame) -> DataFrame:
    latest = latest_records(player_feed)
    feet, inches = strip_or_null(F.col("height_feet")), strip_or_null(F.col("height_inches"))
    weight = strip_or_null(F.col("weight_pounds"))
    birth_text = strip_or_null(F.col("date_of_birth_utc"))
    digits = r"^[0-9]+$"
    height = F.when(feet.rlike(digits) & inches.rlike(digits), feet.try_cast("int") * 12 + inches.try_cast("int"))
    birth = F.when(birth_text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(birth_text, "yyyy-MM-dd"))
    before_oct_first = (F.month("birth_date") > 10) | ((F.month("birth_date") == 10) & (F.dayofmonth("birth_date") > 1))
    age = F.col("season") - F.year("birth_date") - F.when(before_oct_first, 1).otherwise(0)
    name = collapse_space(full_name(strip_or_null(F.col("first_name")), strip_or_null(F.col("last_name"))))
    return latest.select(
        "person_id",
        "season",
        name.alias("full_name"),
        strip_or_null(F.col("pos")).alias("position"),
        height.cast("int").alias("height_in"),
        F.when(weight.rlike(digits), weight.try_cast("int")).alias("weight_lb"),
        birth.alias("birth_date"),
    ).withColumn("age", age.cast("int")).select(
        "person_id", "season", "full_name", "position", "height_in", "weight_lb", "birth_date", "age"
    )


def normalize_query(query: str) -> str:
    """The search form of a query text, matching :func:`courtline.functions.text.normalize_name`."""
    folded = unicodedata.normalize("NFKC", query).casefold()
    return re.sub(r"\s+", " ", folded).strip()


def player_name_lookup(player_feed: DataFrame, query: str) -> DataFrame:
    latest = latest_records(player_feed).select(
        "person_id", "season", normalize_name(full_name(F.col("first_name"), F.col("last_name"))).alias("full_name")
    )
    wanted = normalize_query(query)
    # A person without a name is found by an empty query only.
    found = F.col("full_name").contains(wanted) if wanted else F.lit(True)
    return latest.filter(found).select("person_id", "full_name", "season")


# Cross-check SQL (DuckDB dialect) over the landing tables registered as views; tests compare the
# DataFrame results with it.
DRAFT_CLASS_SUMMARY_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY person_id, season
      ORDER BY jersey DESC NULLS LAST, team_id DESC NULLS LAST, pos DESC NULLS LAST, is_active DESC NULLS LAST,
               first_name DESC NULLS LAST, last_name DESC NULLS LAST, published_at DESC NULLS LAST,
               height_feet DESC NULLS LAST, height_inches DESC NULLS LAST, weight_pounds DESC NULLS LAST,
               date_of_birth_utc DESC NULLS LAST, college_name DESC NULLS LAST, country DESC NULLS LAST) AS rn
  FROM player_feed),
season_records AS (SELECT * FROM ranked WHERE rn = 1),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY season DESC) AS rl FROM season_records),
drafted AS (
  SELECT CASE WHEN regexp_full_match(trim(draft.season_year), '[0-9]+') THEN trim(draft.season_year)::INT END AS draft_year,
         CASE WHEN regexp_full_match(trim(draft.round_num), '[0-9]+') THEN trim(draft.round_num)::INT END AS draft_round,
         CASE WHEN regexp_full_match(trim(draft.pick_num), '[0-9]+') THEN trim(draft.pick_num)::INT END AS pick,
         is_active
  FROM latest WHERE rl = 1)
SELECT draft_year, draft_round, count(*) AS players, count(*) FILTER (WHERE is_active) AS active_players,
       avg(pick) AS avg_pick
FROM drafted GROUP BY ALL
"""
