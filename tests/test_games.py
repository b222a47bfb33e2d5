"""Game and player analytics checked against plain-Python computations over the same game plays."""

from __future__ import annotations

import math
from collections import defaultdict

import pandas as pd
import pytest

from courtline.operators import games, players
from courtline.plans import analytics


@pytest.fixture(scope="module")
def plays_df(spark, small_dir):
    return analytics.game_plays(spark, small_dir).checkpoint(eager=True) if spark.sparkContext.getCheckpointDir() \
        else analytics.game_plays(spark, small_dir).cache()


@pytest.fixture(scope="module")
def plays_pd(plays_df) -> pd.DataFrame:
    frame = plays_df.toPandas()
    return frame.sort_values(["game_id", "period_idx", "play_idx"]).reset_index(drop=True)


def _by_game(plays_pd):
    for game_id, rows in plays_pd.groupby("game_id", sort=True):
        yield game_id, rows.to_dict("records")


def _none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NA else v


def test_final_scores(plays_df, plays_pd):
    expected = {}
    for game_id, rows in _by_game(plays_pd):
        last = max(rows, key=lambda r: (-1 if _none(r["evt"]) is None else r["evt"], r["period_idx"], r["play_idx"]))
        expected[game_id] = (_none(last["hs"]), _none(last["vs"]), max(int(r["p"]) for r in rows))
    got = {r["game_id"]: (r["home_score"], r["visitor_score"], r["periods"]) for r in games.final_scores(plays_df).collect()}
    assert got == expected


def test_lead_changes_and_ties(plays_df, plays_pd):
    expected = {}
    for game_id, rows in _by_game(plays_pd):
        rows = [r for r in rows if _none(r["hs"]) is not None and _none(r["vs"]) is not None]
        changes = ties = 0
        last_leader = None
        prev = None
        for r in rows:
            leader = "h" if r["hs"] > r["vs"] else "v" if r["vs"] > r["hs"] else None
            if leader and last_leader and leader != last_leader:
                changes += 1
            if leader:
                last_leader = leader
            if r["hs"] == r["vs"] > 0 and prev is not None and prev["hs"] != prev["vs"]:
                ties += 1
            prev = r
        expected[game_id] = (changes, ties, max(max(r["hs"] - r["vs"], 0) for r in rows),
                             max(max(r["vs"] - r["hs"], 0) for r in rows))
    got = {r["game_id"]: (r["lead_changes"], r["times_tied"], r["largest_home_lead"], r["largest_visitor_lead"])
           for r in games.lead_changes_per_game(plays_df).collect()}
    assert got == expected


def test_largest_scoring_run(plays_df, plays_pd):
    expected = {}
    for game_id, rows in _by_game(plays_pd):
        scoring = [r for r in rows if (_none(r["opt1"]) or 0) > 0 and r["tid"] != 0]
        best = None
        i = 0
        while i < len(scoring):
            j = i
            points = 0
            while j < len(scoring) and scoring[j]["tid"] == scoring[i]["tid"]:
                points += scoring[j]["opt1"]
                j += 1
            if best is None or points > best[1]:
                best = (scoring[i]["tid"], points, scoring[i]["evt"])
            i = j
        if best:
            expected[game_id] = best
    got = {r["game_id"]: (r["run_team_id"], r["run_points"], r["start_evt"]) for r in games.largest_scoring_run(plays_df).collect()}
    assert got == expected


def test_box_score_points_and_assists(plays_df, plays_pd):
    pts = defaultdict(int)
    ast = defaultdict(int)
    for r in plays_pd.to_dict("records"):
        if _none(r["pid"]) not in (None, 0) and r["etype"] in (1, 3) and _none(r["opt1"]) is not None:
            pts[(r["game_id"], r["pid"])] += r["opt1"]
        opid = r["opid"] or ""
        if r["etype"] == 1 and opid.isdigit() and not opid.startswith("0"):
            ast[(r["game_id"], int(opid))] += 1
    box = {(r["game_id"], r["player_id"]): (r["pts"], r["ast"]) for r in players.player_game_box_scores(plays_df).collect()}
    for key, value in pts.items():
        assert box[key][0] == value
    for key, value in ast.items():
        assert box[key][1] == value
    assert all(v[0] == pts.get(k, 0) and v[1] == ast.get(k, 0) for k, v in box.items())


def test_made_shot_streaks(plays_df, plays_pd):
    shots = plays_pd[plays_pd["etype"].isin([1, 2]) & (plays_pd["pid"] != 0)]
    shots = shots.sort_values(["season", "pid", "game_date", "game_id", "period_idx", "play_idx"])
    expected = {}
    for (season, pid), rows in shots.groupby(["season", "pid"]):
        best = run = 0
        for etype in rows["etype"]:
            run = run + 1 if etype == 1 else 0
            best = max(best, run)
        expected[(season, pid)] = (len(rows), best)
    got = {(r["season"], r["player_id"]): (r["attempts"], r["longest_streak"]) for r in players.made_shot_streaks(plays_df).collect()}
    assert got == expected


def test_possessions(plays_df, plays_pd):
    scores = games.final_scores(plays_df)
    got = {r["game_id"]: (r["home_poss"], r["visitor_poss"]) for r in games.possessions_and_pace(plays_df, scores).collect()}
    for game_id, rows in _by_game(plays_pd):
        home, visitor = rows[0]["home_team_id"], rows[0]["visitor_team_id"]
        counts = {home: [0, 0, 0, 0], visitor: [0, 0, 0, 0]}
        last_miss_team = None
        for r in rows:
            team = r["tid"]
            if team in counts:
                c = counts[team]
                if r["etype"] in (1, 2):
                    c[0] += 1
                if r["etype"] == 3:
                    c[1] += 1
                if r["etype"] == 5:
                    c[2] += 1
                if r["etype"] == 4 and last_miss_team is not None and team == last_miss_team:
                    c[3] += 1
            if r["etype"] == 2 or (r["etype"] == 3 and r["opt1"] == 0):
                last_miss_team = r["tid"]
        poss = {t: c[0] + 0.44 * c[1] + c[2] - c[3] for t, c in counts.items()}
        assert got[game_id] == pytest.approx((poss[home], poss[visitor]))


def test_standings_ranks_are_dense_per_season(plays_df):
    standings = games.team_standings(games.final_scores(plays_df)).toPandas()
    for _, rows in standings.groupby("season"):
        assert sorted(rows["rank"]) == list(range(1, len(rows) + 1))
        ordered = rows.sort_values("rank")
        keys = list(zip(-ordered["win_pct"], -ordered["wins"], ordered["team_id"]))
        assert keys == sorted(keys)


def test_sampled_shot_chart_is_reproducible_and_near_fraction(plays_df):
    first = players.sampled_shot_chart(plays_df, 0.2, seed=3)
    second = players.sampled_shot_chart(plays_df.repartition(5), 0.2, seed=3)
    key = ["game_id", "evt", "player_id", "locX", "locY"]
    a = first.toPandas().sort_values(key).reset_index(drop=True)
    b = second.toPandas().sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)
    population = plays_df.filter("etype IN (1, 2) AND tid != 0").groupBy("season", "tid").count().collect()
    kept = a.merge(plays_df.select("game_id", "season").distinct().toPandas(), on="game_id").groupby(
        ["season", "team_id"]).size()
    for row in population:
        k = kept.get((row["season"], row["tid"]), 0)
        n = row["count"]
        assert abs(k - 0.2 * n) <= 4 * math.sqrt(n * 0.2 * 0.8) + 1


def test_approximate_quantiles_and_distinct(plays_df, plays_pd):
    q = players.approx_shot_distance_quantiles(plays_df).toPandas().set_index(["season", "player_id"])
    shots = plays_pd[plays_pd["etype"].isin([1, 2]) & (plays_pd["pid"] != 0) & plays_pd["locX"].notna() & plays_pd["locY"].notna()]
    for (season, pid), rows in shots.groupby(["season", "pid"]):
        d = sorted(math.sqrt(x * x + y * y) / 10 for x, y in zip(rows["locX"], rows["locY"]))
        exact = d[math.ceil(0.5 * len(d)) - 1]
        got = q.loc[(season, pid), "p50"]
        rank = sum(1 for v in d if v <= got)
        assert abs(rank - math.ceil(0.5 * len(d))) <= max(1, 0.01 * len(d)) or abs(got - exact) <= 0.1 * exact
    est = players.approx_distinct_players(plays_df).toPandas().set_index(["season", "team_id"])["players_est"]
    exact = plays_pd[(plays_pd["pid"] != 0) & (plays_pd["tid"] != 0)].groupby(["season", "tid"])["pid"].nunique()
    for key, value in exact.items():
        assert abs(est[key] - value) <= 2


def test_parsed_store_gives_the_same_game_plays(spark, small_dir, scratch, plays_df):
    from courtline.sources import parsed_store

    store = f"{scratch}/parsed"
    assert parsed_store.update(spark, small_dir, store)
    from_store = analytics.game_final_scores(spark, small_dir, parsed_dir=store)
    direct = games.final_scores(plays_df)
    assert sorted(map(tuple, from_store.collect())) == sorted(map(tuple, direct.collect()))
