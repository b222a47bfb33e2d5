"""Game-level analytics over game plays: final scores, records, splits and in-game sequences.

Game plays are the plays of each scheduled game's final document (see
:func:`courtline.operators.documents.game_plays`).  Sequential rules (runs, lead changes, the score
before a play) use windows partitioned by game and ordered by document position; a game's final
document holds a few hundred plays, so every window partition is small whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions import shots
from courtline.functions.text import strip_unicode

DOC_ORDER = ["period_idx", "play_idx"]


def in_document_order() -> Window:
    return Window.partitionBy("game_id").orderBy(*DOC_ORDER)


def is_regular_season(game_id: Column) -> Column:
    """Regular-season game ids have '2' as third character (preseason '1')."""
    return F.substring(game_id, 3, 1) == "2"


def play_order_key() -> Column:
    """One sortable long per play: event number, then period position, then play position.

    Packing the order into a primitive lets "value of the last play" aggregates run as hash aggregates
    (a struct-valued ordering forces a sort-based aggregate over every play).  Event numbers below
    2^31, periods below 2^8 and plays per period below 2^23 fit; a null event number sorts first.
    """
    evt = F.coalesce(F.col("evt").cast("long"), F.lit(-1))
    return evt * (1 << 31) + F.col("period_idx").cast("long") * (1 << 23) + F.col("play_idx").cast("long")


def final_scores(plays: DataFrame) -> DataFrame:
    """One row per game with plays: score of its last play (largest evt, then later in the document),
    periods played, and the winner (null on a tie or a missing score)."""
    order = play_order_key()
    games = plays.groupBy(
        "game_id",
        F.col("gcode").alias("game_code"),
        "game_date",
        "season",
        "home_team_id",
        "visitor_team_id",
    ).agg(
        F.max_by("hs", order).alias("home_score"),
        F.max_by("vs", order).alias("visitor_score"),
        F.max("p").alias("periods"),
    )
    home, visitor = F.col("home_score"), F.col("visitor_score")
    winner = F.when(home > visitor, F.col("home_team_id")).when(visitor > home, F.col("visitor_team_id"))
    return games.select(
        "game_id",
        "game_code",
        "game_date",
        "season",
        "home_team_id",
        "visitor_team_id",
        "home_score",
        "visitor_score",
        F.col("periods").cast("int"),
        winner.alias("winner_team_id"),
    )


def team_games(scores: DataFrame) -> DataFrame:
    """Each scored game twice, once from each side: team, opponent, venue, points for and against."""
    scored = scores.filter(F.col("home_score").isNotNull() & F.col("visitor_score").isNotNull())
    sides = F.array(
        F.struct(
            F.col("home_team_id").alias("team_id"),
            F.col("visitor_team_id").alias("opponent_id"),
            F.lit("home").alias("venue"),
            F.col("home_score").alias("points_for"),
            F.col("visitor_score").alias("points_against"),
        ),
        F.struct(
            F.col("visitor_team_id").alias("team_id"),
            F.col("home_team_id").alias("opponent_id"),
            F.lit("away").alias("venue"),
            F.col("visitor_score").alias("points_for"),
            F.col("home_score").alias("points_against"),
        ),
    )
    return scored.select("game_id", "game_date", "season", "winner_team_id", F.inline(sides))


def _won(c_for="points_for", c_against="points_against"):
    return F.col(c_for) > F.col(c_against)


def _lost(c_for="points_for", c_against="points_against"):
    return F.col(c_for) < F.col(c_against)


def team_standings(scores: DataFrame) -> DataFrame:
    """Regular-season win-loss records and rank per season (win_pct, then wins, then team id)."""
    decided = scores.filter(is_regular_season(F.col("game_id")) & F.col("winner_team_id").isNotNull())
    sides = team_games(decided)
    records = sides.groupBy("season", "team_id").agg(
        F.count_if(_won()).alias("wins"), F.count_if(_lost()).alias("losses")
    ).withColumn("win_pct", shots.ratio(F.col("wins"), F.col("wins") + F.col("losses")))
    order = Window.partitionBy("season").orderBy(F.desc("win_pct"), F.desc("wins"), F.asc("team_id"))
    return records.withColumn("rank", F.row_number().over(order).cast("int"))


def head_to_head_records(scores: DataFrame) -> DataFrame:
    return team_games(scores).groupBy("season", "team_id", "opponent_id").agg(
        F.count("*").alias("games"),
        F.count_if(_won()).alias("wins"),
        F.count_if(_lost()).alias("losses"),
        F.sum("points_for").cast("bigint").alias("points_for"),
        F.sum("points_against").cast("bigint").alias("points_against"),
    )


def home_away_splits(scores: DataFrame) -> DataFrame:
    return team_games(scores).groupBy("season", "team_id", "venue").agg(
        F.count("*").alias("games"),
        F.count_if(_won()).alias("wins"),
        F.count_if(_lost()).alias("losses"),
        F.avg("points_for").alias("avg_points_for"),
        F.avg("points_against").alias("avg_points_against"),
    )


def back_to_back_splits(scores: DataFrame) -> DataFrame:
    """Results by rest: days since the team's previous scored game (any season)."""
    sides = team_games(scores)
    previous = F.lag("game_date").over(Window.partitionBy("team_id").orderBy("game_date", "game_id"))
    rest = F.datediff(F.col("game_date"), previous)
    rest_class = (
        F.when(previous.isNull(), F.lit("first")).when(rest <= 1, F.lit("back_to_back")).otherwise(F.lit("rested"))
    )
    classified = sides.withColumn("rest_class", rest_class)
    return classified.groupBy("season", "team_id", "rest_class").agg(
        F.count("*").alias("games"), F.count_if(_won()).alias("wins")
    ).withColumn("win_pct", shots.ratio(F.col("wins"), F.col("games")))


def period_scoring_splits(plays: DataFrame, periods: DataFrame, scheduled: DataFrame) -> DataFrame:
    """Points of the home and the visitor team in every listed period of every game (0 when none)."""
    teams = scheduled.select("game_id", "home_team_id", "visitor_team_id")
    slots = (
        periods.select("game_id", F.col("p").alias("period"))
        .distinct()
        .join(teams, "game_id")
        .select("game_id", "period", F.explode(F.array("home_team_id", "visitor_team_id")).alias("team_id"))
        .distinct()
    )
    points = plays.groupBy("game_id", F.col("p").alias("period"), F.col("tid").alias("team_id")).agg(
        F.sum("opt1").alias("points")
    )
    return slots.join(points, ["game_id", "period", "team_id"], "left").select(
        "game_id", F.col("period").cast("int"), "team_id",
        F.coalesce(F.col("points"), F.lit(0)).cast("bigint").alias("points"),
    )


def lead_changes_per_game(plays: DataFrame) -> DataFrame:
    scored = plays.filter(F.col("hs").isNotNull() & F.col("vs").isNotNull())
    w = in_document_order()
    leader = F.when(F.col("hs") > F.col("vs"), F.lit("home")).when(F.col("vs") > F.col("hs"), F.lit("visitor"))
    with_leader = scored.withColumn("leader", leader)
    before = with_leader.withColumn(
        "last_leader", F.last("leader", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    ).withColumn("prev_tied", F.lag(F.col("hs") == F.col("vs")).over(w))
    change = F.col("leader").isNotNull() & F.col("last_leader").isNotNull() & (F.col("leader") != F.col("last_leader"))
    tie = (F.col("hs") == F.col("vs")) & (F.col("hs") > 0) & (F.col("prev_tied") == F.lit(False))
    return before.groupBy("game_id").agg(
        F.count_if(change).alias("lead_changes"),
        F.count_if(tie).alias("times_tied"),
        F.max(F.greatest(F.col("hs") - F.col("vs"), F.lit(0))).cast("int").alias("largest_home_lead"),
        F.max(F.greatest(F.col("vs") - F.col("hs"), F.lit(0))).cast("int").alias("largest_visitor_lead"),
    )


def largest_scoring_run(plays: DataFrame) -> DataFrame:
    """Largest run of consecutive scoring plays by one team in each game (ties: the earliest run)."""
    scoring = plays.filter((F.col("opt1") > 0) & (F.col("tid") != 0))
    w = in_document_order()
    new_run = F.coalesce(F.lag("tid").over(w) != F.col("tid"), F.lit(True)).cast("int")
    runs = scoring.withColumn("run_no", F.sum(new_run).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    per_run = runs.groupBy("game_id", "run_no").agg(
        F.first("tid").alias("run_team_id"),
        F.sum("opt1").cast("bigint").alias("run_points"),
        F.min_by("evt", F.struct(*DOC_ORDER)).alias("start_evt"),
    )
    best = per_run.groupBy("game_id").agg(
        F.max_by(
            F.struct("run_team_id", "run_points", "start_evt"), F.struct("run_points", -F.col("run_no"))
        ).alias("b")
    )
    return best.select("game_id", "b.run_team_id", "b.run_points", F.col("b.start_evt").cast("int").alias("start_evt"))


def score_consistency_check(plays: DataFrame) -> DataFrame:
    w = in_document_order()
    prev_hs, prev_vs = F.lag("hs").over(w), F.lag("vs").over(w)
    framed = plays.select("game_id", "p", "evt", "hs", "vs", "opt1", prev_hs.alias("prev_hs"), prev_vs.alias("prev_vs"))
    known = framed.filter(
        F.col("hs").isNotNull() & F.col("vs").isNotNull() & F.col("opt1").isNotNull()
        & F.col("prev_hs").isNotNull() & F.col("prev_vs").isNotNull()
    )
    delta = (F.col("hs") + F.col("vs")) - (F.col("prev_hs") + F.col("prev_vs"))
    reason = F.when((F.col("hs") < F.col("prev_hs")) | (F.col("vs") < F.col("prev_vs")), F.lit("decrease")).when(
        delta != F.col("opt1"), F.lit("mismatch")
    )
    return known.select(
        "game_id", F.col("p").alias("period"), "evt", reason.alias("reason"), delta.cast("int").alias("delta"), "opt1"
    ).filter(F.col("reason").isNotNull())


def event_description_mismatch(plays: DataFrame) -> DataFrame:
    de, etype = F.col("de"), F.col("etype")
    reason = (
        F.when(de.isNull() & etype.isin(1, 2, 3), F.lit("no_description"))
        .when((etype == 1) & ~shots.contains(de, ": Made"), F.lit("made_not_said"))
        .when((etype == 2) & ~shots.contains(de, ": Missed"), F.lit("missed_not_said"))
        .when((etype == 2) & (F.col("opt1") != 0), F.lit("points_on_miss"))
    )
    return plays.select(
        "game_id", F.col("p").alias("period"), "evt", "etype", reason.alias("reason")
    ).filter(F.col("reason").isNotNull())


def possessions_and_pace(plays: DataFrame, scores: DataFrame) -> DataFrame:
    """Estimated possessions of both sides and pace per 48 minutes of every game."""
    w = in_document_order()
    missed = F.when((F.col("etype") == 2) | ((F.col("etype") == 3) & (F.col("opt1") == 0)), F.col("tid"))
    marked = plays.withColumn(
        "miss_tid", F.last(missed, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    )
    oreb = (F.col("etype") == 4) & (F.col("tid") == F.col("miss_tid"))
    side = F.when(F.col("tid") == F.col("home_team_id"), F.lit("home")).when(
        F.col("tid") == F.col("visitor_team_id"), F.lit("visitor")
    )
    poss = (
        F.count_if(F.col("etype").isin(1, 2))
        + 0.44 * F.count_if(F.col("etype") == 3)
        + F.count_if(F.col("etype") == 5)
        - F.count_if(oreb)
    )
    per_side = (
        marked.withColumn("side", side)
        .filter(F.col("side").isNotNull())
        .groupBy("game_id")
        .pivot("side", ["home", "visitor"])
        .agg(poss.cast("double"))
    )
    games = scores.select("game_id", (48 + 5 * (F.col("periods") - 4)).cast("int").alias("minutes"))
    joined = games.join(per_side, "game_id", "left").select(
        "game_id",
        F.coalesce(F.col("home"), F.lit(0.0)).alias("home_poss"),
        F.coalesce(F.col("visitor"), F.lit(0.0)).alias("visitor_poss"),
        "minutes",
    )
    pace = (F.col("home_poss") + F.col("visitor_poss")) / 2 * 48 / F.col("minutes")
    return joined.withColumn("pace", pace.cast("double"))


def team_ratings_per_100(pace: DataFrame, scores: DataFrame) -> DataFrame:
    """Points scored and allowed per 100 possessions of every team per season."""
    games = scores.filter(F.col("home_score").isNotNull() & F.col("visitor_score").isNotNull()).join(
        pace.select("game_id", "home_poss", "visitor_poss"), "game_id"
    )
    sides = games.select(
        "season",
        F.inline(
            F.array(
                F.struct(
                    F.col("home_team_id").alias("team_id"),
                    F.col("home_score").alias("pts_for"),
                    F.col("visitor_score").alias("pts_against"),
                    F.col("home_poss").alias("poss_for"),
                    F.col("visitor_poss").alias("poss_against"),
                ),
                F.struct(
                    F.col("visitor_team_id").alias("team_id"),
                    F.col("visitor_score").alias("pts_for"),
                    F.col("home_score").alias("pts_against"),
                    F.col("visitor_poss").alias("poss_for"),
                    F.col("home_poss").alias("poss_against"),
                ),
            )
        ),
    )
    totals = sides.groupBy("season", "team_id").agg(
        F.count("*").alias("games"),
        F.sum("pts_for").alias("pf"),
        F.sum("pts_against").alias("pa"),
        F.sum("poss_for").alias("possf"),
        F.sum("poss_against").alias("possa"),
    )
    off = 100 * shots.ratio(F.col("pf"), F.col("possf"))
    deff = 100 * shots.ratio(F.col("pa"), F.col("possa"))
    return totals.select(
        "season", "team_id", "games", off.alias("off_rating"), deff.alias("def_rating"), (off - deff).alias("net_rating")
    )


def replay_review_outcomes(plays: DataFrame) -> DataFrame:
    """Instant-replay reviews per season by kind and outcome, parsed from '<kind> - <outcome>'."""
    prefix = "Instant Replay: "
    reviews = plays.filter((F.col("etype") == 18) & F.col("de").startswith(prefix))
    rest = F.expr(f"substring(de, {len(prefix) + 1})")
    body = F.substring_index(rest, " Note:", 1)
    has_sep = F.instr(body, " - ") > 0
    kind = F.when(has_sep, strip_unicode(F.substring_index(body, " - ", 1)))
    outcome = F.when(has_sep, strip_unicode(F.expr("substring(_body, instr(_body, ' - ') + 3)")))
    parsed = reviews.withColumn("_body", body).select("season", "game_id", kind.alias("kind"), outcome.alias("outcome"))
    return parsed.groupBy("season", "kind", "outcome").agg(
        F.count("*").alias("reviews"), F.count_distinct("game_id").alias("games")
    )


def team_four_factors(plays: DataFrame) -> DataFrame:
    """The four factors of every team per season: effective field-goal rate, turnovers per possession,
    share of its own missed shots it rebounded, and free throws made per field-goal attempt."""
    w = in_document_order()
    missed = F.when((F.col("etype") == 2) | ((F.col("etype") == 3) & (F.col("opt1") == 0)), F.col("tid"))
    marked = plays.withColumn(
        "miss_tid", F.last(missed, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    ).filter(F.col("tid").isNotNull() & (F.col("tid") != 0))
    etype = F.col("etype")
    three = shots.contains(F.col("de"), shots.THREE_POINT)
    own = marked.groupBy("season", F.col("tid").alias("team_id")).agg(
        F.count_if(etype.isin(1, 2)).alias("fga"),
        F.count_if(etype == 1).alias("fgm"),
        F.count_if((etype == 1) & three).alias("tpm"),
        F.count_if(etype == 3).alias("fta"),
        F.count_if((etype == 3) & (F.col("opt1") == 1)).alias("ftm"),
        F.count_if(etype == 5).alias("tov"),
        F.count_if((etype == 4) & (F.col("tid") == F.col("miss_tid"))).alias("oreb"),
    )
    chances = marked.filter((etype == 4) & F.col("miss_tid").isNotNull()).groupBy(
        "season", F.col("miss_tid").alias("team_id")
    ).agg(F.count("*").alias("rebound_chances"))
    joined = own.join(chances, ["season", "team_id"], "left")
    poss = F.col("fga") + 0.44 * F.col("fta") + F.col("tov") - F.col("oreb")
    return joined.select(
        "season", "team_id",
        shots.ratio(F.col("fgm") + 0.5 * F.col("tpm"), F.col("fga")).alias("efg_pct"),
        shots.ratio(F.col("tov"), poss).alias("tov_rate"),
        shots.ratio(F.col("oreb"), F.col("rebound_chances")).alias("oreb_rate"),
        shots.ratio(F.col("ftm"), F.col("fga")).alias("ft_rate"),
    )


# Cross-check SQL (DuckDB dialect) over the landing tables registered as views, reading game plays
# straight from the JSON bodies with DuckDB's JSON functions; tests compare the DataFrame results.
GAME_PLAYS_CTES = """
entries AS (SELECT published_at, unnest(mscd.g) AS g FROM schedule_feed),
listed AS (SELECT DISTINCT g.gid AS gid FROM entries),
merged AS (
  SELECT gid, home_team_id, visitor_team_id FROM (
    SELECT g.gid AS gid, g.h.tid AS home_team_id, g.v.tid AS visitor_team_id,
           row_number() OVER (PARTITION BY g.gid ORDER BY coalesce(g.stt = 'PPD', false), published_at DESC,
             CASE WHEN regexp_full_match(g.gdte, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(g.gdte, '%Y-%m-%d')::DATE
                  WHEN regexp_full_match(g.gdte, '\\d{2}/\\d{2}/\\d{4}') THEN try_strptime(g.gdte, '%m/%d/%Y')::DATE
             END DESC NULLS LAST, g.gcode DESC NULLS LAST) AS rn
    FROM entries) WHERE rn = 1),
usable AS (
  SELECT doc_id, gid, fetched_at, body FROM pbp_documents
  WHERE status = 200 AND body IS NOT NULL AND body <> '' AND CASE WHEN json_valid(body)
    THEN coalesce(json_type(body, '$.g.gcode') = 'VARCHAR' AND json_type(body, '$.g.pd') = 'ARRAY', false)
    ELSE false END),
finals AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY gid ORDER BY fetched_at DESC, doc_id DESC) AS rn
    FROM usable WHERE gid IN (SELECT gid FROM listed)) WHERE rn = 1),
periods AS (
  SELECT gid, json_extract_string(body, '$.g.gcode') AS gcode, pi,
         json_extract(body, '$.g.pd[' || pi || ']') AS period
  FROM finals, range(json_array_length(body, '$.g.pd')::BIGINT) AS t(pi)),
raw_plays AS (
  SELECT gid, gcode, pi, pj, TRY_CAST(json_extract_string(period, '$.p') AS INTEGER) AS p,
         json_extract(period, '$.pla[' || pj || ']') AS play
  FROM periods, range(coalesce(json_array_length(period, '$.pla'), 0)::BIGINT) AS t(pj)),
game_plays AS (
  SELECT r.gid AS game_id, r.gcode, r.pi, r.pj, r.p,
         TRY_CAST(json_extract_string(play, '$.evt') AS INTEGER) AS evt,
         json_extract_string(play, '$.de') AS de,
         TRY_CAST(json_extract_string(play, '$.locX') AS INTEGER) AS locX,
         TRY_CAST(json_extract_string(play, '$.locY') AS INTEGER) AS locY,
         TRY_CAST(json_extract_string(play, '$.opt1') AS INTEGER) AS opt1,
         TRY_CAST(json_extract_string(play, '$.mtype') AS INTEGER) AS mtype,
         TRY_CAST(json_extract_string(play, '$.etype') AS INTEGER) AS etype,
         json_extract_string(play, '$.opid') AS opid,
         TRY_CAST(json_extract_string(play, '$.tid') AS BIGINT) AS tid,
         TRY_CAST(json_extract_string(play, '$.pid') AS BIGINT) AS pid,
         TRY_CAST(json_extract_string(play, '$.hs') AS INTEGER) AS hs,
         TRY_CAST(json_extract_string(play, '$.vs') AS INTEGER) AS vs,
         CASE WHEN regexp_matches(r.gcode, '^\\d{8}') THEN try_strptime(substr(r.gcode, 1, 8), '%Y%m%d')::DATE END AS game_date,
         m.home_team_id, m.visitor_team_id
  FROM raw_plays r LEFT JOIN merged m ON m.gid = r.gid)
"""

EXTRACT_PLAYS_SQL = "WITH " + GAME_PLAYS_CTES + """
SELECT de AS description, gcode AS game_code, etype::VARCHAR AS event_type, locX, locY,
       mtype::VARCHAR AS make_type, pid::VARCHAR AS player_id, tid::VARCHAR AS team_id
FROM game_plays
"""

GAME_FINAL_SCORES_SQL = "WITH " + GAME_PLAYS_CTES + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY evt DESC NULLS LAST, pi DESC, pj DESC) AS rl,
         max(p) OVER (PARTITION BY game_id) AS periods
  FROM game_plays)
SELECT game_id, gcode AS game_code, game_date,
       CASE WHEN month(game_date) >= 8 THEN year(game_date) ELSE year(game_date) - 1 END AS season,
       home_team_id, visitor_team_id, hs AS home_score, vs AS visitor_score, periods,
       CASE WHEN hs > vs THEN home_team_id WHEN vs > hs THEN visitor_team_id END AS winner_team_id
FROM ranked WHERE rl = 1
"""

TEAM_STANDINGS_SQL = """
WITH scores AS (""" + GAME_FINAL_SCORES_SQL + """),
decided AS (SELECT * FROM scores WHERE substr(game_id, 3, 1) = '2' AND winner_team_id IS NOT NULL),
sides AS (
  SELECT season, home_team_id AS team_id, home_score > visitor_score AS won, home_score < visitor_score AS lost FROM decided
  UNION ALL
  SELECT season, visitor_team_id, visitor_score > home_score, visitor_score < home_score FROM decided),
records AS (
  SELECT season, team_id, count(*) FILTER (WHERE won) AS wins, count(*) FILTER (WHERE lost) AS losses
  FROM sides GROUP BY season, team_id)
SELECT season, team_id, wins, losses, wins / (wins + losses) AS win_pct,
       row_number() OVER (PARTITION BY season ORDER BY wins / (wins + losses) DESC, wins DESC, team_id) AS rank
FROM records
"""

PLAYER_GAME_BOX_SCORES_SQL = "WITH " + GAME_PLAYS_CTES + """,
own AS (
  SELECT game_id, pid AS player_id, tid,
         CASE WHEN etype IN (1, 3) THEN opt1 END AS pts, (etype = 1)::INT AS fgm, (etype IN (1, 2))::INT AS fga,
         (etype = 1 AND coalesce(contains(de, '3pt Shot'), false))::INT AS tpm,
         (etype IN (1, 2) AND coalesce(contains(de, '3pt Shot'), false))::INT AS tpa,
         (etype = 3 AND opt1 = 1)::INT AS ftm, (etype = 3)::INT AS fta, (etype = 4)::INT AS reb,
         (etype = 5)::INT AS tov, (etype = 6)::INT AS pf
  FROM game_plays WHERE pid IS NOT NULL AND pid <> 0),
assists AS (
  SELECT game_id, opid::BIGINT AS player_id, count(*) AS ast
  FROM game_plays WHERE etype = 1 AND regexp_full_match(opid, '[1-9][0-9]*') GROUP BY ALL),
teams AS (
  SELECT game_id, player_id, arg_max(tid, (n, tid)) AS team_id FROM (
    SELECT game_id, player_id, tid, count(*) AS n FROM own WHERE tid IS NOT NULL GROUP BY ALL) GROUP BY ALL),
stats AS (
  SELECT game_id, player_id, coalesce(sum(pts), 0) AS pts, sum(fgm) AS fgm, sum(fga) AS fga, sum(tpm) AS tpm,
         sum(tpa) AS tpa, sum(ftm) AS ftm, sum(fta) AS fta, sum(reb) AS reb, sum(tov) AS tov, sum(pf) AS pf
  FROM own GROUP BY ALL),
players AS (SELECT game_id, player_id FROM stats UNION SELECT game_id, player_id FROM assists)
SELECT p.game_id, p.player_id, t.team_id,
       coalesce(s.pts, 0) AS pts, coalesce(s.fgm, 0) AS fgm, coalesce(s.fga, 0) AS fga, coalesce(s.tpm, 0) AS tpm,
       coalesce(s.tpa, 0) AS tpa, coalesce(s.ftm, 0) AS ftm, coalesce(s.fta, 0) AS fta, coalesce(s.reb, 0) AS reb,
       coalesce(a.ast, 0) AS ast, coalesce(s.tov, 0) AS tov, coalesce(s.pf, 0) AS pf
FROM players p
LEFT JOIN stats s USING (game_id, player_id)
LEFT JOIN assists a USING (game_id, player_id)
LEFT JOIN teams t USING (game_id, player_id)
"""

HEAD_TO_HEAD_RECORDS_SQL = """
WITH scores AS (""" + GAME_FINAL_SCORES_SQL + """),
scored AS (SELECT * FROM scores WHERE home_score IS NOT NULL AND visitor_score IS NOT NULL),
sides AS (
  SELECT season, home_team_id AS team_id, visitor_team_id AS opponent_id, home_score AS pf, visitor_score AS pa FROM scored
  UNION ALL
  SELECT season, visitor_team_id, home_team_id, visitor_score, home_score FROM scored)
SELECT season, team_id, opponent_id, count(*) AS games, count(*) FILTER (WHERE pf > pa) AS wins,
       count(*) FILTER (WHERE pf < pa) AS losses, sum(pf) AS points_for, sum(pa) AS points_against
FROM sides GROUP BY ALL
"""

ASSIST_PAIRS_SQL = "WITH " + GAME_PLAYS_CTES + """
SELECT CASE WHEN month(game_date) >= 8 THEN year(game_date) ELSE year(game_date) - 1 END AS season,
       opid::BIGINT AS passer_id, pid AS scorer_id, count(*) AS assists, sum(opt1) AS points
FROM game_plays WHERE etype = 1 AND pid <> 0 AND regexp_full_match(opid, '[0-9]+')
GROUP BY ALL
"""

SHOT_DISTANCE_HISTOGRAM_SQL = "WITH " + GAME_PLAYS_CTES + """,
shots AS (
  SELECT CASE WHEN month(game_date) >= 8 THEN year(game_date) ELSE year(game_date) - 1 END AS season,
         floor(sqrt(locX::DOUBLE * locX + locY::DOUBLE * locY) / 10)::INT AS bin_ft, etype, de
  FROM game_plays WHERE etype IN (1, 2) AND locX IS NOT NULL AND locY IS NOT NULL)
SELECT season, bin_ft, count(*) AS attempts, count(*) FILTER (WHERE etype = 1) AS made,
       (count(*) FILTER (WHERE etype = 1))::DOUBLE / count(*) AS pct,
       (count(*) FILTER (WHERE coalesce(contains(de, '3pt Shot'), false)))::DOUBLE / count(*) AS three_share
FROM shots GROUP BY ALL
"""

HOME_AWAY_SPLITS_SQL = """
WITH scores AS (""" + GAME_FINAL_SCORES_SQL + """),
scored AS (SELECT * FROM scores WHERE home_score IS NOT NULL AND visitor_score IS NOT NULL),
sides AS (
  SELECT season, home_team_id AS team_id, 'home' AS venue, home_score AS pf, visitor_score AS pa FROM scored
  UNION ALL
  SELECT season, visitor_team_id, 'away', visitor_score, home_score FROM scored)
SELECT season, team_id, venue, count(*) AS games, count(*) FILTER (WHERE pf > pa) AS wins,
       count(*) FILTER (WHERE pf < pa) AS losses, avg(pf) AS avg_points_for, avg(pa) AS avg_points_against
FROM sides GROUP BY ALL
"""

PLAYER_SEASON_TOTALS_SQL = """
WITH box AS (""" + PLAYER_GAME_BOX_SCORES_SQL + """),
seasons AS (
  SELECT DISTINCT game_id, CASE WHEN month(game_date) >= 8 THEN year(game_date) ELSE year(game_date) - 1 END AS season
  FROM (""" + GAME_FINAL_SCORES_SQL + """))
SELECT s.season, b.player_id, count(*) AS games, sum(pts) AS pts, sum(fgm) AS fgm, sum(fga) AS fga,
       sum(tpm) AS tpm, sum(tpa) AS tpa, sum(ftm) AS ftm, sum(fta) AS fta, sum(reb) AS reb, sum(ast) AS ast,
       sum(pts)::DOUBLE / count(*) AS ppg, sum(reb)::DOUBLE / count(*) AS rpg, sum(ast)::DOUBLE / count(*) AS apg
FROM box b JOIN seasons s USING (game_id)
GROUP BY ALL
"""
