"""Game, team and player analytics jobs, each computed from the landing tables.

Those over plays start from the game plays: the plays of each scheduled game's final usable document, with
the game's date, season and home and visitor teams.  They take ``parsed_dir``, the folder of a store of parsed documents,
and then read columns instead of the landed JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import games, health, lineups, models, players, ratings, roster, schedule, units
from courtline.operators.documents import document_periods, game_plays as attach_game_context
from courtline.operators.extract import scheduled_final_documents, scheduled_final_documents_from_landing
from courtline.plans import star
from courtline.session import checkpoint_dir, stored_once, work_dir
from courtline.sources import landing, parsed_store
from courtline.sources.documents import fetch_status


def _final_documents(spark: SparkSession, landing_dir: str, feed: DataFrame, parsed_dir: str | None = None) -> DataFrame:
    if parsed_dir:
        return scheduled_final_documents(parsed_store.read(spark, parsed_dir), feed)
    return scheduled_final_documents_from_landing(landing.read_documents(spark, landing_dir), feed)


def game_plays(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    """Game plays from the landed documents, or from a store of parsed documents when ``parsed_dir``
    is given (see :mod:`courtline.sources.parsed_store`): then no JSON is parsed, and the
    choice of final documents reads only the narrow columns of the store."""
    feed = landing.read_schedule_feed(spark, landing_dir)
    return attach_game_context(_final_documents(spark, landing_dir, feed, parsed_dir), schedule.schedule_upsert_merge(feed))


def _plays_once(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    """Game plays written once, for jobs that read them in several branches and would parse the documents in each."""
    return stored_once(game_plays(spark, landing_dir, parsed_dir), "game-plays")


def game_final_scores(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    return games.final_scores(game_plays(spark, landing_dir, parsed_dir))


def team_standings(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    return games.team_standings(game_final_scores(spark, landing_dir, parsed_dir=parsed_dir))


def head_to_head_records(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    return games.head_to_head_records(game_final_scores(spark, landing_dir, parsed_dir=parsed_dir))


def home_away_splits(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    return games.home_away_splits(game_final_scores(spark, landing_dir, parsed_dir=parsed_dir))


def back_to_back_splits(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    return games.back_to_back_splits(game_final_scores(spark, landing_dir, parsed_dir=parsed_dir))


def period_scoring_splits(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    feed = landing.read_schedule_feed(spark, landing_dir)
    finals = stored_once(_final_documents(spark, landing_dir, feed, parsed_dir), "final-documents")
    merged = schedule.schedule_upsert_merge(feed)
    periods = document_periods(finals).withColumnRenamed("gid", "game_id")
    return games.period_scoring_splits(attach_game_context(finals, merged), periods, merged)


def lead_changes_per_game(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    return games.lead_changes_per_game(game_plays(spark, landing_dir, parsed_dir=parsed_dir))


def largest_scoring_run(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    return games.largest_scoring_run(game_plays(spark, landing_dir, parsed_dir=parsed_dir))


def score_consistency_check(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    return games.score_consistency_check(game_plays(spark, landing_dir, parsed_dir=parsed_dir))


def event_description_mismatch(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    return games.event_description_mismatch(game_plays(spark, landing_dir, parsed_dir=parsed_dir))


def possessions_and_pace(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    plays = _plays_once(spark, landing_dir, parsed_dir)
    return games.possessions_and_pace(plays, games.final_scores(plays))


def team_ratings_per_100(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    plays = _plays_once(spark, landing_dir, parsed_dir)
    scores = games.final_scores(plays)
    return games.team_ratings_per_100(games.possessions_and_pace(plays, scores), scores)


def replay_review_outcomes(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    return games.replay_review_outcomes(game_plays(spark, landing_dir, parsed_dir=parsed_dir))


# --- players ------------------------------------------------------------------------------------


def _box(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    return players.player_game_box_scores(game_plays(spark, landing_dir, parsed_dir=parsed_dir))


def player_game_box_scores(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    return players.box_score_columns(_box(spark, landing_dir, parsed_dir=parsed_dir))


def player_season_totals(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    return players.player_season_totals(_box(spark, landing_dir, parsed_dir=parsed_dir))


def scoring_leaders(spark: SparkSession, landing_dir: str, min_games: int = 5, parsed_dir: str | None = None) -> DataFrame:
    return players.scoring_leaders(
        player_season_totals(spark, landing_dir, parsed_dir=parsed_dir), landing.read_player_feed(spark, landing_dir), min_games
    )


def free_throw_leaders(spark: SparkSession, landing_dir: str, min_fta: int = 10, parsed_dir: str | None = None) -> DataFrame:
    return players.free_throw_leaders(player_season_totals(spark, landing_dir, parsed_dir=parsed_dir), min_fta)


def true_shooting_leaders(spark: SparkSession, landing_dir: str, min_fga: int = 20, parsed_dir: str | None = None) -> DataFrame:
    return players.true_shooting_leaders(player_season_totals(spark, landing_dir, parsed_dir=parsed_dir), min_fga)


def rolling_ten_game_points(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    return players.rolling_ten_game_points(_box(spark, landing_dir, parsed_dir=parsed_dir))


def player_vs_opponent_splits(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    plays = _plays_once(spark, landing_dir, parsed_dir)
    return players.player_vs_opponent_splits(players.player_game_box_scores(plays), games.final_scores(plays))


def game_top_scorers(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    return players.game_top_scorers(_box(spark, landing_dir, parsed_dir=parsed_dir))


def player_team_stints(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    return players.player_team_stints(game_plays(spark, landing_dir, parsed_dir=parsed_dir))


def team_shooting_by_month(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    return players.team_shooting_by_month(game_plays(spark, landing_dir, parsed_dir=parsed_dir))


def shot_zone_summary(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    return players.shot_zone_summary(game_plays(spark, landing_dir, parsed_dir=parsed_dir))


def assist_pairs(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    return players.assist_pairs(game_plays(spark, landing_dir, parsed_dir=parsed_dir))


def clutch_shooting(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    return players.clutch_shooting(game_plays(spark, landing_dir, parsed_dir=parsed_dir))


def made_shot_streaks(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    return players.made_shot_streaks(game_plays(spark, landing_dir, parsed_dir=parsed_dir))


def shot_distance_histogram(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    return players.shot_distance_histogram(game_plays(spark, landing_dir, parsed_dir=parsed_dir))


def approx_distinct_players(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    return players.approx_distinct_players(game_plays(spark, landing_dir, parsed_dir=parsed_dir))


def approx_shot_distance_quantiles(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    return players.approx_shot_distance_quantiles(game_plays(spark, landing_dir, parsed_dir=parsed_dir))


def sampled_shot_chart(spark: SparkSession, landing_dir: str, fraction: float = 0.05, seed: int = 7, parsed_dir: str | None = None) -> DataFrame:
    return players.sampled_shot_chart(game_plays(spark, landing_dir, parsed_dir=parsed_dir), fraction, seed)


# --- schedule reports ---------------------------------------------------------------------------


def postponed_games(spark: SparkSession, landing_dir: str) -> DataFrame:
    feed = landing.read_schedule_feed(spark, landing_dir)
    usable_gids = star.fetch_statuses(spark, landing_dir).filter("ok").select("gid")
    return schedule.postponed_games(feed, schedule.schedule_upsert_merge(feed), usable_gids)


def arena_game_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    return schedule.arena_game_counts(schedule.schedule_upsert_merge(landing.read_schedule_feed(spark, landing_dir)))


# --- player feed ----------------------------------------------------------------------------------


def player_history_scd2(spark: SparkSession, landing_dir: str) -> DataFrame:
    return roster.player_history_scd2(landing.read_player_feed(spark, landing_dir))


def roster_changes_between_seasons(spark: SparkSession, landing_dir: str) -> DataFrame:
    return roster.roster_changes_between_seasons(landing.read_player_feed(spark, landing_dir))


def draft_class_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    return roster.draft_class_summary(landing.read_player_feed(spark, landing_dir))


def player_measurements_clean(spark: SparkSession, landing_dir: str) -> DataFrame:
    return roster.player_measurements_clean(landing.read_player_feed(spark, landing_dir))


# Name fragment searched when no query is given.
DEFAULT_NAME_QUERY = "  GONOUX "


def player_name_lookup(spark: SparkSession, landing_dir: str, query: str = DEFAULT_NAME_QUERY) -> DataFrame:
    return roster.player_name_lookup(landing.read_player_feed(spark, landing_dir), query)


# --- fetch health ---------------------------------------------------------------------------------


def fetch_health_daily(spark: SparkSession, landing_dir: str) -> DataFrame:
    documents = landing.read_documents(spark, landing_dir).withColumn("digest", F.sha2("body", 256))
    return health.fetch_health_daily(stored_once(fetch_status(documents, keep=("digest",)), "fetch-status"))


def late_documents_report(spark: SparkSession, landing_dir: str, max_days: int = 2) -> DataFrame:
    return health.late_documents_report(star.fetch_statuses(spark, landing_dir), max_days)


# --- ratings and graphs ---------------------------------------------------------------------------


def team_elo_ratings(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    return ratings.team_elo_ratings(game_final_scores(spark, landing_dir, parsed_dir=parsed_dir))


def bradley_terry_strength(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    return ratings.bradley_terry_strength(game_final_scores(spark, landing_dir, parsed_dir=parsed_dir))


def assist_network_pagerank(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    checkpoint_dir(spark)
    return ratings.assist_network_pagerank(stored_once(assist_pairs(spark, landing_dir, parsed_dir), "assist-pairs"))


def teammate_components(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    checkpoint_dir(spark)
    return ratings.teammate_components(_plays_once(spark, landing_dir, parsed_dir))


def similar_players(spark: SparkSession, landing_dir: str, min_games: int = 5, parsed_dir: str | None = None) -> DataFrame:
    return ratings.similar_players(player_season_totals(spark, landing_dir, parsed_dir=parsed_dir), min_games)


# --- models and lineups -----------------------------------------------------------------------------


def shot_make_model(spark: SparkSession, landing_dir: str, model_dir: str | None = None, parsed_dir: str | None = None) -> DataFrame:
    """Held-out make probabilities of the test season's shots; the model and metrics go to ``model_dir``
    (default: a fresh folder under the checkpoint folder)."""
    target = model_dir or work_dir(spark, "shot_make_model")
    checkpoint_dir(spark)
    predictions, _ = models.shot_make_model(game_plays(spark, landing_dir, parsed_dir=parsed_dir), target)
    return predictions


def win_probability_model(spark: SparkSession, landing_dir: str, model_dir: str | None = None, parsed_dir: str | None = None) -> DataFrame:
    target = model_dir or work_dir(spark, "win_probability_model")
    checkpoint_dir(spark)
    plays = _plays_once(spark, landing_dir, parsed_dir)
    predictions, _ = models.win_probability_model(plays, games.final_scores(plays), target)
    return predictions


def shot_location_clusters(spark: SparkSession, landing_dir: str, k: int = 8, parsed_dir: str | None = None) -> DataFrame:
    checkpoint_dir(spark)
    return models.shot_location_clusters(game_plays(spark, landing_dir, parsed_dir=parsed_dir), k)


def _lineup_plays(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    """The narrow play columns on-court tracking reads, written once: the tracking reads them in several
    branches, and a checkpoint keeps each branch from parsing the documents again."""
    checkpoint_dir(spark)
    return game_plays(spark, landing_dir, parsed_dir=parsed_dir).select(
        "game_id", "season", "period_idx", "play_idx", "p", "cl", "etype", "opt1", "opid", "pid", "tid",
        "home_team_id", "visitor_team_id",
    ).checkpoint(eager=True)


def on_court_plus_minus(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    return lineups.on_court_plus_minus(_lineup_plays(spark, landing_dir, parsed_dir=parsed_dir))


def team_four_factors(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    return games.team_four_factors(game_plays(spark, landing_dir, parsed_dir=parsed_dir))


def player_game_minutes(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    return lineups.player_game_minutes(_lineup_plays(spark, landing_dir, parsed_dir=parsed_dir))


def _unit_plays(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    return units.plays_with_units(_lineup_plays(spark, landing_dir, parsed_dir=parsed_dir), landing.read_game_sheets(spark, landing_dir))


def lineup_net_ratings(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    return units.lineup_net_ratings(_unit_plays(spark, landing_dir, parsed_dir=parsed_dir))


def adjusted_plus_minus(spark: SparkSession, landing_dir: str, penalty: float = 2000.0, parsed_dir: str | None = None) -> DataFrame:
    return units.adjusted_plus_minus(_unit_plays(spark, landing_dir, parsed_dir=parsed_dir), penalty)


def referee_foul_rates(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    return units.referee_foul_rates(game_plays(spark, landing_dir, parsed_dir=parsed_dir), landing.read_game_sheets(spark, landing_dir))


def shot_making_over_expected(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    return players.shot_making_over_expected(game_plays(spark, landing_dir, parsed_dir=parsed_dir))


def assist_network_by_team(spark: SparkSession, landing_dir: str, parsed_dir: str | None = None) -> DataFrame:
    checkpoint_dir(spark)
    return ratings.assist_network_by_team(players.team_assist_pairs(game_plays(spark, landing_dir, parsed_dir=parsed_dir)).checkpoint(eager=True))
