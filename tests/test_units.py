"""Units, officials, shot making and team networks checked against plain replays of the sample games."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from courtline.operators import players, ratings
from courtline.plans import analytics
from courtline.sources import landing


@pytest.fixture(scope="module")
def plays_df(spark, small_dir):
    return analytics.game_plays(spark, small_dir).checkpoint(eager=True)


@pytest.fixture(scope="module")
def games(plays_df):
    """The plays of each game in document order."""
    found = defaultdict(list)
    for row in plays_df.orderBy("game_id", "period_idx", "play_idx").collect():
        found[row["game_id"]].append(row)
    return found


@pytest.fixture(scope="module")
def sheets(spark, small_dir):
    latest = {}
    for row in landing.read_game_sheets(spark, small_dir).orderBy("published_at", "sheet_id").collect():
        latest[row["gid"]] = row
    return latest


@pytest.fixture(scope="module")
def replayed(games, sheets):
    """(play, off_rebound, {team: unit or None}) of each counted play, by replaying the substitutions."""
    out = []
    for gid, plays in games.items():
        listed = defaultdict(list)
        for s in sheets[gid]["starters"] if gid in sheets else []:
            listed[s["p"], s["tid"]].append(s["players"])
        court, missed = {}, None
        for play in plays:
            teams = play["home_team_id"], play["visitor_team_id"]
            for team in teams:
                if (play["p"], team) not in court:
                    start = listed[play["p"], team]
                    good = len(start) == 1 and start[0] and len({p for p in start[0] if p is not None}) == 5
                    court[play["p"], team] = set(start[0]) if good else None
            if play["etype"] == 8:
                unit = court.get((play["p"], play["tid"]))
                entering = int(play["opid"]) if (play["opid"] or "").isdigit() else 0
                if unit and play["pid"] in unit and entering and entering not in unit:
                    unit.remove(play["pid"])
                    unit.add(entering)
            if play["etype"] in (1, 2, 3, 4, 5) and play["tid"] in teams:
                now = {t: tuple(sorted(court[play["p"], t])) if court[play["p"], t] else None for t in teams}
                out.append((play, play["etype"] == 4 and play["tid"] == missed, now))
            if play["etype"] == 2 or play["etype"] == 3 and play["opt1"] == 0:
                missed = play["tid"]
    return out


def test_shot_making_compares_like_with_like(plays_df, games):
    def kind(play):
        x, y = play["locX"], play["locY"]
        return play["season"], "3pt Shot" in (play["de"] or ""), None if x is None or y is None else int(math.hypot(x, y) / 10)

    taken = [p for plays in games.values() for p in plays if p["etype"] in (1, 2) and p["pid"]]
    league, own = defaultdict(list), defaultdict(list)
    for play in taken:
        league[kind(play)].append(play["opt1"] or 0)
    for play in taken:
        own[play["season"], play["pid"]].append((play["opt1"] or 0, np.mean(league[kind(play)])))
    got = players.shot_making_over_expected(plays_df).collect()
    assert {(r["season"], r["player_id"]) for r in got} == set(own)
    for r in got:
        points, expected = map(sum, zip(*own[r["season"], r["player_id"]]))
        assert (r["attempts"], r["points"]) == (len(own[r["season"], r["player_id"]]), points)
        assert r["expected_points"] == pytest.approx(expected)


def test_team_networks_are_ranked_apart(spark):
    rows = [(2023, 1, 11, 12, 3), (2023, 1, 12, 11, 1), (2023, 1, 11, 13, 1), (2023, 2, 11, 21, 5), (2024, 1, 11, 12, 2)]
    pairs = spark.createDataFrame(rows, "season int, team_id bigint, passer_id bigint, scorer_id bigint, assists bigint")
    got = {(r["season"], r["team_id"], r["player_id"]): r for r in ratings.assist_network_by_team(pairs).collect()}
    assert len(got) == 7
    for network in {key[:2] for key in got}:
        nodes = sorted(key[2] for key in got if key[:2] == network)
        step = np.zeros((len(nodes), len(nodes)))
        for season, team, src, dst, n in rows:
            if (season, team) == network:
                step[nodes.index(dst), nodes.index(src)] = n
        step = np.where(step.sum(axis=0) > 0, step / np.maximum(step.sum(axis=0), 1), 1 / len(nodes))
        ranks = np.linalg.solve(np.eye(len(nodes)) - 0.85 * step, np.full(len(nodes), 0.15 / len(nodes)))
        assert [got[*network, n]["pagerank"] for n in nodes] == pytest.approx(list(ranks), abs=1e-7)
    assert (got[2023, 1, 11]["assists_given"], got[2023, 1, 11]["assists_received"]) == (4, 1)
    assert (got[2023, 2, 21]["assists_given"], got[2023, 2, 21]["assists_received"]) == (0, 5)
