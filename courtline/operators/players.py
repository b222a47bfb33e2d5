"""Player statistics from game plays: box scores, season totals, leaderboards and shooting splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions import shots
from courtline.functions.dates import clock_seconds
from courtline.functions.text import full_name
from courtline.operators.games import DOC_ORDER, in_document_order

BOX_STATS = ["pts", "fgm", "fga", "tpm", "tpa", "ftm", "fta", "reb", "ast", "tov", "pf"]
SEASON_SUMS = ["pts", "fgm", "fga", "tpm", "tpa", "ftm", "fta", "reb", "ast"]

# Canonical decimal text of a positive player id, as assists name the passer.
PLAYER_ID_TEXT = r"^[1-9][0-9]*$"


def player_game_box_scores(plays: DataFrame) -> DataFrame:
    """Box score line of every player in every game, with the game's date and season.

    Each play is turned into at most two credits: one for its player (pid) and one assist for the
    passer (opid) of a made shot.  A first aggregate per (game, player, team of the play) and a second
    per (game, player) then give all counts and the player's most frequent team in two narrow steps.
    """
    etype, de = F.col("etype"), F.col("de")
    three = shots.contains(de, shots.THREE_POINT)
    own = F.struct(
        F.col("pid").alias("player_id"),
        F.col("tid").alias("team_id"),
        F.lit(1).alias("own"),
        F.when(etype.isin(1, 3), F.col("opt1")).alias("pts"),
        (etype == 1).cast("int").alias("fgm"),
        etype.isin(1, 2).cast("int").alias("fga"),
        ((etype == 1) & three).cast("int").alias("tpm"),
        (etype.isin(1, 2) & three).cast("int").alias("tpa"),
        ((etype == 3) & (F.col("opt1") == 1)).cast("int").alias("ftm"),
        (etype == 3).cast("int").alias("fta"),
        (etype == 4).cast("int").alias("reb"),
        F.lit(0).alias("ast"),
        (etype == 5).cast("int").alias("tov"),
        (etype == 6).cast("int").alias("pf"),
    )
    assist = F.struct(
        F.col("opid").try_cast("bigint").alias("player_id"),
        F.lit(None).cast("bigint").alias("team_id"),
        F.lit(0).alias("own"),
        F.lit(None).cast("int").alias("pts"),
        *[F.lit(0).alias(c) for c in ("fgm", "fga", "tpm", "tpa", "ftm", "fta", "reb")],
        F.lit(1).alias("ast"),
        *[F.lit(0).alias(c) for c in ("tov", "pf")],
    )
    credits = F.array(
        F.when(F.col("pid").isNotNull() & (F.col("pid") != 0), own),
        F.when((etype == 1) & F.col("opid").rlike(PLAYER_ID_TEXT), assist),
    )
    exploded = plays.select(
        "game_id", "game_date", "season", F.explode(F.filter(credits, lambda c: c.isNotNull())).alias("c")
    ).select("game_id", "game_date", "season", "c.*")
    per_team = exploded.groupBy("game_id", "game_date", "season", "player_id", "team_id").agg(
        F.sum("own").alias("own_plays"), *[F.sum(s).alias(s) for s in BOX_STATS]
    )
    team_choice = F.max_by(
        "team_id", F.struct(F.when(F.col("team_id").isNotNull(), F.col("own_plays")), "team_id")
    )
    box = per_team.groupBy("game_id", "game_date", "season", "player_id").agg(
        team_choice.alias("team_id"), *[F.coalesce(F.sum(s), F.lit(0)).cast("bigint").alias(s) for s in BOX_STATS]
    )
    return box


def box_score_columns(box: DataFrame) -> DataFrame:
    return box.select("game_id", "player_id", "team_id", *BOX_STATS)


def player_season_totals(box: DataFrame) -> DataFrame:
    totals = box.groupBy("season", "player_id").agg(
        F.count("*").alias("games"), *[F.sum(s).cast("bigint").alias(s) for s in SEASON_SUMS]
    )
    return totals.select(
        "season",
        "player_id",
        "games",
        *SEASON_SUMS,
        shots.ratio(F.col("pts"), F.col("games")).alias("ppg"),
        shots.ratio(F.col("reb"), F.col("games")).alias("rpg"),
        shots.ratio(F.col("ast"), F.col("games")).alias("apg"),
    )


def _top_per_season(df: DataFrame, order, k: int) -> DataFrame:
    w = Window.partitionBy("season").orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def season_names(player_feed: DataFrame) -> DataFrame:
    """Per person and season, the full name of the latest-published feed record."""
    named = player_feed.select(
        F.col("person_id").try_cast("bigint").alias("player_id"),
        "season",
        "published_at",
        full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
    )
    return named.groupBy("player_id", "season").agg(
        F.max_by("full_name", F.struct("published_at", "full_name")).alias("full_name")
    )


def scoring_leaders(totals: DataFrame, player_feed: DataFrame, min_games: int = 5, k: int = 10) -> DataFrame:
    eligible = totals.filter(F.col("games") >= min_games)
    top = _top_per_season(eligible, [F.desc("ppg"), F.desc("pts"), F.asc("player_id")], k)
    return top.join(season_names(player_feed), ["player_id", "season"], "left").select(
        "season", "rank", "player_id", "full_name", "games", "pts", "ppg"
    )


def free_throw_leaders(totals: DataFrame, min_fta: int = 10, k: int = 10) -> DataFrame:
    eligible = totals.filter(F.col("fta") >= min_fta).withColumn(
        "ft_pct", shots.ratio(F.col("ftm"), F.col("fta"))
    )
    top = _top_per_season(eligible, [F.desc("ft_pct"), F.desc("fta"), F.asc("player_id")], k)
    return top.select("season", "rank", "player_id", "ftm", "fta", "ft_pct")


def true_shooting_leaders(totals: DataFrame, min_fga: int = 20, k: int = 10) -> DataFrame:
    eligible = totals.filter(F.col("fga") >= min_fga).select(
        "season",
        "player_id",
        "fga",
        shots.ratio(F.col("pts"), 2 * (F.col("fga") + 0.44 * F.col("fta"))).alias("ts_pct"),
        shots.ratio(F.col("fgm") + 0.5 * F.col("tpm"), F.col("fga")).alias("efg_pct"),
    )
    top = _top_per_season(eligible, [F.desc("ts_pct"), F.desc("fga"), F.asc("player_id")], k)
    return top.select("season", "rank", "player_id", "fga", "ts_pct", "efg_pct")


def rolling_ten_game_points(box: DataFrame, window_games: int = 10) -> DataFrame:
    w = Window.partitionBy("player_id").orderBy("game_date", "game_id").rowsBetween(-(window_games - 1), 0)
    return box.select(
        "game_id",
        "player_id",
        "game_date",
        "pts",
        F.count("*").over(w).cast("int").alias("window_games"),
        F.avg("pts").over(w).alias("rolling_avg_pts"),
    )


def player_vs_opponent_splits(box: DataFrame, scores: DataFrame) -> DataFrame:
    games = scores.select("game_id", "home_team_id", "visitor_team_id")
    rows = box.filter(F.col("team_id").isNotNull()).join(games, "game_id")
    opponent = F.when(F.col("team_id") == F.col("home_team_id"), F.col("visitor_team_id")).when(
        F.col("team_id") == F.col("visitor_team_id"), F.col("home_team_id")
    )
    against = rows.withColumn("opponent_id", opponent).filter(F.col("opponent_id").isNotNull())
    agg = against.groupBy("season", "player_id", "opponent_id").agg(
        F.count("*").alias("games"),
        F.sum("pts").cast("bigint").alias("pts"),
        F.sum("fgm").cast("bigint").alias("fgm"),
        F.sum("fga").cast("bigint").alias("fga"),
    )
    return agg.select(
        "season", "player_id", "opponent_id", "games", "pts",
        shots.ratio(F.col("pts"), F.col("games")).alias("ppg"), "fgm", "fga",
        shots.ratio(F.col("fgm"), F.col("fga")).alias("fg_pct"),
    )


def game_top_scorers(box: DataFrame) -> DataFrame:
    best = box.filter(F.col("team_id").isNotNull()).groupBy("game_id", "team_id").agg(
        F.max_by(
            F.struct("player_id", "pts", "reb", "ast"), F.struct("pts", "fgm", -F.col("player_id"))
        ).alias("b")
    )
    return best.select("game_id", "team_id", "b.player_id", "b.pts", "b.reb", "b.ast")


def player_team_stints(plays: DataFrame) -> DataFrame:
    rows = plays.filter((F.col("pid") != 0) & (F.col("tid") != 0))
    stints = rows.groupBy("season", F.col("pid").alias("player_id"), F.col("tid").alias("team_id")).agg(
        F.count_distinct("game_id").alias("games"),
        F.min("game_date").alias("first_game"),
        F.max("game_date").alias("last_game"),
    )
    teams = F.count("*").over(Window.partitionBy("season", "player_id"))
    return stints.withColumn("teams_in_season", teams.cast("bigint"))


def team_shooting_by_month(plays: DataFrame) -> DataFrame:
    etype = F.col("etype")
    three = shots.contains(F.col("de"), shots.THREE_POINT)
    agg = plays.filter(F.col("tid") != 0).groupBy(
        F.col("tid").alias("team_id"), F.year("game_date").alias("year"), F.month("game_date").alias("month")
    ).agg(
        F.count_if(etype.isin(1, 2)).alias("fga"),
        F.count_if(etype == 1).alias("fgm"),
        F.count_if(etype.isin(1, 2) & three).alias("tpa"),
        F.count_if((etype == 1) & three).alias("tpm"),
        F.count_if(etype == 3).alias("fta"),
        F.count_if((etype == 3) & (F.col("opt1") == 1)).alias("ftm"),
    )
    return agg.filter((F.col("fga") + F.col("fta")) > 0).select(
        "team_id", "year", "month", "fga", "fgm", shots.ratio(F.col("fgm"), F.col("fga")).alias("fg_pct"),
        "tpa", "tpm", shots.ratio(F.col("tpm"), F.col("tpa")).alias("tp_pct"),
        "fta", "ftm", shots.ratio(F.col("ftm"), F.col("fta")).alias("ft_pct"),
    )


def _assisted_shots(plays: DataFrame) -> DataFrame:
    """Made shots with a scorer and a passer, as passer_id and scorer_id."""
    passer = F.when(F.col("opid").rlike(r"^[0-9]+$"), F.col("opid").try_cast("bigint"))
    return plays.filter((F.col("etype") == 1) & (F.col("pid") != 0) & passer.isNotNull()).withColumns(
        {"passer_id": passer, "scorer_id": F.col("pid")}
    )


def assist_pairs(plays: DataFrame) -> DataFrame:
    return _assisted_shots(plays).groupBy("season", "passer_id", "scorer_id").agg(
        F.count("*").alias("assists"), F.sum("opt1").cast("bigint").alias("points")
    )


def team_assist_pairs(plays: DataFrame) -> DataFrame:
    """How often each passer assisted each scorer of a team per season."""
    return _assisted_shots(plays).filter(F.col("tid") != 0).groupBy(
        "season", F.col("tid").alias("team_id"), "passer_id", "scorer_id"
    ).agg(F.count("*").alias("assists"))


def shot_making_over_expected(plays: DataFrame) -> DataFrame:
    """Every player's points from field goals beside what the league scores from the same distances and kinds.

    Shots without a location are compared among themselves.  The league's means come from the players' sums, so
    plays are read and shuffled once.
    """
    kind = ["season", "three", "bin_ft"]
    sums = plays.filter(F.col("etype").isin(1, 2) & (F.col("pid") != 0)).groupBy(
        "season", F.col("pid").alias("player_id"),
        F.coalesce(shots.contains(F.col("de"), shots.THREE_POINT), F.lit(False)).alias("three"),
        F.floor(shots.distance_ft(F.col("locX"), F.col("locY"))).alias("bin_ft"),
    ).agg(F.count("*").alias("attempts"), F.sum(F.coalesce("opt1", F.lit(0))).cast("bigint").alias("points"))
    alike = Window.partitionBy(*kind)
    mean = F.sum("points").over(alike) / F.sum("attempts").over(alike)
    totals = sums.withColumn("expected", F.col("attempts") * mean).groupBy("season", "player_id").agg(
        F.sum("attempts").alias("attempts"), F.sum("points").alias("points"), F.sum("expected").alias("expected_points")
    )
    return totals.withColumn("ratio", shots.ratio(F.col("points"), F.col("expected_points")))


def clutch_shooting(plays: DataFrame, max_clock_s: int = 300, max_margin: int = 5) -> DataFrame:
    w = in_document_order()
    margin_before = F.coalesce(
        F.lag(F.abs(F.coalesce(F.col("hs"), F.lit(0)) - F.coalesce(F.col("vs"), F.lit(0)))).over(w), F.lit(0)
    )
    framed = plays.withColumn("margin_before", margin_before)
    clutch = framed.filter(
        F.col("etype").isin(1, 2)
        & (F.col("pid") != 0)
        & (F.col("p") >= 4)
        & (clock_seconds(F.col("cl")) <= max_clock_s)
        & (F.col("margin_before") <= max_margin)
    )
    agg = clutch.groupBy("season", F.col("pid").alias("player_id")).agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("etype") == 1).alias("made"),
        F.sum(F.when(F.col("etype") == 1, F.col("opt1"))).cast("bigint").alias("points"),
    )
    return agg.select(
        "season", "player_id", "attempts", "made", shots.ratio(F.col("made"), F.col("attempts")).alias("pct"),
        F.coalesce(F.col("points"), F.lit(0)).cast("bigint").alias("points"),
    )


def made_shot_streaks(plays: DataFrame) -> DataFrame:
    """Longest run of consecutive made field goals per player and season, across games."""
    attempts = plays.filter(F.col("etype").isin(1, 2) & (F.col("pid") != 0)).select(
        "season", F.col("pid").alias("player_id"), "game_date", "game_id", *DOC_ORDER,
        (F.col("etype") == 1).alias("made"),
    )
    w = Window.partitionBy("season", "player_id").orderBy("game_date", "game_id", *DOC_ORDER)
    grouped = attempts.withColumn(
        "misses_before", F.sum((~F.col("made")).cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    streaks = grouped.groupBy("season", "player_id", "misses_before").agg(
        F.count("*").alias("n"), F.count_if("made").alias("makes")
    )
    return streaks.groupBy("season", "player_id").agg(
        F.sum("n").cast("bigint").alias("attempts"), F.max("makes").cast("bigint").alias("longest_streak")
    )


def shot_zone_summary(plays: DataFrame) -> DataFrame:
    shots_df = plays.filter(F.col("etype").isin(1, 2) & (F.col("tid") != 0))
    d = shots.distance_ft(F.col("locX"), F.col("locY"))
    zone = (
        F.when(shots.contains(F.col("de"), shots.THREE_POINT), F.lit("three"))
        .when(F.col("locX").isNull() | F.col("locY").isNull(), F.lit("unknown"))
        .when(d < 4, F.lit("restricted"))
        .when(d < 14, F.lit("paint"))
        .otherwise(F.lit("mid"))
    )
    agg = shots_df.groupBy("season", F.col("tid").alias("team_id"), zone.alias("zone")).agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("etype") == 1).alias("made"),
        F.coalesce(F.sum(F.when(F.col("etype") == 1, F.col("opt1"))), F.lit(0)).cast("bigint").alias("points"),
    )
    return agg.select(
        "season", "team_id", "zone", "attempts", "made", shots.ratio(F.col("made"), F.col("attempts")).alias("pct"),
        "points", shots.ratio(F.col("points"), F.col("attempts")).alias("points_per_shot"),
    )


def shot_distance_histogram(plays: DataFrame) -> DataFrame:
    located = plays.filter(F.col("etype").isin(1, 2) & F.col("locX").isNotNull() & F.col("locY").isNotNull())
    agg = located.groupBy(
        "season", F.floor(shots.distance_ft(F.col("locX"), F.col("locY"))).cast("int").alias("bin_ft")
    ).agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("etype") == 1).alias("made"),
        F.count_if(shots.contains(F.col("de"), shots.THREE_POINT)).alias("threes"),
    )
    return agg.select(
        "season", "bin_ft", "attempts", "made", shots.ratio(F.col("made"), F.col("attempts")).alias("pct"),
        shots.ratio(F.col("threes"), F.col("attempts")).alias("three_share"),
    )


def approx_distinct_players(plays: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct player counts per team and season (mergeable partial sketches)."""
    rows = plays.filter((F.col("pid") != 0) & (F.col("tid") != 0))
    return rows.groupBy("season", F.col("tid").alias("team_id")).agg(
        F.approx_count_distinct("pid", rsd).cast("double").alias("players_est")
    )


def approx_shot_distance_quantiles(plays: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of shot distance per player and season from mergeable quantile sketches."""
    located = plays.filter(
        F.col("etype").isin(1, 2) & (F.col("pid") != 0) & F.col("locX").isNotNull() & F.col("locY").isNotNull()
    ).select("season", F.col("pid").alias("player_id"), shots.distance_ft(F.col("locX"), F.col("locY")).alias("d"))
    agg = located.groupBy("season", "player_id").agg(
        F.count("*").alias("shots"), F.percentile_approx("d", [0.25, 0.5, 0.75], accuracy).alias("q")
    )
    return agg.select("season", "player_id", "shots", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p75"))


def sampled_shot_chart(plays: DataFrame, fraction: float = 0.05, seed: int = 7) -> DataFrame:
    """Bernoulli sample of shots per (season, team) stratum, drawn from a hash of the shot's identity.

    The draw depends only on the seed and the shot (game, document position), never on partitioning,
    so the same seed and input give the same rows on any cluster.
    """
    population = plays.filter(F.col("etype").isin(1, 2) & (F.col("tid") != 0))
    scale = float(1 << 53)
    draw = F.pmod(F.xxhash64(F.lit(seed), "game_id", "doc_id", *DOC_ORDER), F.lit(1 << 53)).cast("double") / scale
    kept = population.filter(draw < fraction)
    return kept.select(
        "game_id", F.col("evt").cast("int"), F.col("pid").alias("player_id"), F.col("tid").alias("team_id"),
        "locX", "locY", (F.col("etype") == 1).alias("made"),
    )
