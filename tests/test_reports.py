"""Reports over game plays against plain-Python versions, on the sample landing tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from courtline.operators import games, players
from courtline.plans import analytics, star
from courtline.session import stored_once


@pytest.fixture(scope="module")
def plays_df(spark, small_dir):
    return stored_once(analytics.game_plays(spark, small_dir), "test-plays")


@pytest.fixture(scope="module")
def plays(plays_df) -> list[dict]:
    rows = [row.asDict() for row in plays_df.collect()]
    return sorted(rows, key=lambda r: (r["game_id"], r["period_idx"], r["play_idx"]))


@pytest.fixture(scope="module")
def box_df(plays_df):
    return stored_once(players.player_game_box_scores(plays_df), "test-box-scores")


@pytest.fixture(scope="module")
def totals_df(box_df):
    return stored_once(players.player_season_totals(box_df), "test-totals")


@pytest.fixture(scope="module")
def scores(plays_df) -> dict[str, dict]:
    return {row["game_id"]: row.asDict() for row in games.final_scores(plays_df).collect()}


def _plain(value):
    return round(value, 9) if isinstance(value, float) else value


def _same(found, expected) -> None:
    assert Counter(tuple(map(_plain, row)) for row in found.collect()) == Counter(tuple(map(_plain, row)) for row in expected)


def _ratio(a, b):
    return a / b if b else None


def _with_previous(plays):
    before = None
    for play in plays:
        yield (before if before and before["game_id"] == play["game_id"] else None), play
        before = play


def test_score_consistency(plays_df, plays):
    expected = []
    for before, play in _with_previous(plays):
        if before is None or None in (play["hs"], play["vs"], play["opt1"], before["hs"], before["vs"]):
            continue
        delta = play["hs"] + play["vs"] - before["hs"] - before["vs"]
        if play["hs"] < before["hs"] or play["vs"] < before["vs"]:
            expected.append((play["game_id"], play["p"], play["evt"], "decrease", delta, play["opt1"]))
        elif delta != play["opt1"]:
            expected.append((play["game_id"], play["p"], play["evt"], "mismatch", delta, play["opt1"]))
    _same(games.score_consistency_check(plays_df), expected)


def test_event_description_mismatch(plays_df, plays):
    expected = []
    for r in plays:
        text = r["de"]
        reason = None
        if text is None:
            reason = "no_description" if r["etype"] in (1, 2, 3) else None
        elif r["etype"] == 1 and ": Made" not in text:
            reason = "made_not_said"
        elif r["etype"] == 2 and ": Missed" not in text:
            reason = "missed_not_said"
        if reason is None and r["etype"] == 2 and r["opt1"] not in (0, None):
            reason = "points_on_miss"
        if reason:
            expected.append((r["game_id"], r["p"], r["evt"], r["etype"], reason))
    _same(games.event_description_mismatch(plays_df), expected)


def test_replay_reviews(plays_df, plays):
    groups = defaultdict(list)
    for r in plays:
        if r["etype"] == 18 and (r["de"] or "").startswith("Instant Replay: "):
            kind, dash, outcome = r["de"][len("Instant Replay: "):].split(" Note:")[0].partition(" - ")
            groups[r["season"], kind.strip() if dash else None, outcome.strip() if dash else None].append(r["game_id"])
    assert groups
    _same(games.replay_review_outcomes(plays_df), [(*key, len(ids), len(set(ids))) for key, ids in groups.items()])


def test_period_scoring(spark, small_dir, plays):
    found = analytics.period_scoring_splits(spark, small_dir)
    points = Counter()
    for r in plays:
        points[r["game_id"], r["p"], r["tid"]] += r["opt1"] or 0
    rows = found.collect()
    assert all(row["points"] == points[row["game_id"], row["period"], row["team_id"]] for row in rows)
    assert {(row["game_id"], row["period"]) for row in rows} >= {(r["game_id"], r["p"]) for r in plays}


def test_back_to_back(spark, small_dir, scores):
    by_team = defaultdict(list)
    for game in scores.values():
        if game["home_score"] is not None and game["visitor_score"] is not None:
            for side, other in (("home", "visitor"), ("visitor", "home")):
                by_team[game[f"{side}_team_id"]].append((game["game_date"], game["season"], game[f"{side}_score"] > game[f"{other}_score"]))
    groups = defaultdict(list)
    for team, rows in by_team.items():
        before = None
        for day, season, won in sorted(rows):
            rest = "first" if before is None else "back_to_back" if (day - before).days <= 1 else "rested"
            groups[season, team, rest].append(won)
            before = day
    _same(analytics.back_to_back_splits(spark, small_dir), [(*key, len(won), sum(won), sum(won) / len(won)) for key, won in groups.items()])


def _leaders(rows, order, wanted):
    by_season = defaultdict(list)
    for row in rows:
        by_season[row["season"]].append(row)
    return [wanted(rank, row) for season in by_season.values() for rank, row in enumerate(sorted(season, key=order)[:10], 1)]


def test_free_throw_and_true_shooting_leaders(totals_df):
    totals = [row.asDict() for row in totals_df.collect()]
    _same(players.free_throw_leaders(totals_df, 10), _leaders(
        [r for r in totals if r["fta"] >= 10], lambda r: (-r["ftm"] / r["fta"], -r["fta"], r["player_id"]),
        lambda rank, r: (r["season"], rank, r["player_id"], r["ftm"], r["fta"], r["ftm"] / r["fta"])))

    def true_shooting(r):
        return r["pts"] / (2 * (r["fga"] + 0.44 * r["fta"]))

    _same(players.true_shooting_leaders(totals_df, 20), _leaders(
        [r for r in totals if r["fga"] >= 20], lambda r: (-true_shooting(r), -r["fga"], r["player_id"]),
        lambda rank, r: (r["season"], rank, r["player_id"], r["fga"], true_shooting(r), (r["fgm"] + 0.5 * r["tpm"]) / r["fga"])))


def test_scoring_leaders(spark, small_dir, totals_df):
    totals = [row.asDict() for row in totals_df.collect()]
    found = analytics.scoring_leaders(spark, small_dir, min_games=3)
    _same(found.drop("full_name"), _leaders(
        [r for r in totals if r["games"] >= 3], lambda r: (-r["ppg"], -r["pts"], r["player_id"]),
        lambda rank, r: (r["season"], rank, r["player_id"], r["games"], r["pts"], r["ppg"])))


def test_rolling_points_and_opponents(spark, small_dir, box_df, scores):
    box = [row.asDict() for row in box_df.collect()]
    by_player, against = defaultdict(list), defaultdict(list)
    for row in box:
        game = scores[row["game_id"]]
        by_player[row["player_id"]].append((game["game_date"], row["game_id"], row["pts"]))
        sides = game["home_team_id"], game["visitor_team_id"]
        if row["team_id"] in sides:
            other = sides[1 - sides.index(row["team_id"])]
            against[game["season"], row["player_id"], other].append(row)
    rolling = []
    for player, rows in by_player.items():
        rows.sort(key=lambda r: (r[0] or dt.date.min, r[1]))
        for i, (day, game, pts) in enumerate(rows):
            window = [r[2] for r in rows[max(0, i - 9) : i + 1]]
            rolling.append((game, player, day, pts, len(window), sum(window) / len(window)))
    _same(analytics.rolling_ten_game_points(spark, small_dir), rolling)
    total = {key: [sum(r[name] for r in rows) for name in ("pts", "fgm", "fga")] for key, rows in against.items()}
    _same(analytics.player_vs_opponent_splits(spark, small_dir), [
        (*key, len(against[key]), pts, pts / len(against[key]), fgm, fga, _ratio(fgm, fga)) for key, (pts, fgm, fga) in total.items()])


def test_top_scorers_of_games(box_df):
    best = {}
    for row in (row.asDict() for row in box_df.collect()):
        if row["team_id"] is not None:
            key, rank = (row["game_id"], row["team_id"]), (-row["pts"], -row["fgm"], row["player_id"])
            best[key] = min(best.get(key, (rank, row)), (rank, row), key=lambda x: x[0])
    _same(players.game_top_scorers(box_df), [(*key, r["player_id"], r["pts"], r["reb"], r["ast"]) for key, (_, r) in best.items()])


def test_team_stints(plays_df, plays):
    found, teams = defaultdict(list), defaultdict(set)
    for r in plays:
        if r["pid"] not in (0, None) and r["tid"] not in (0, None):
            found[r["season"], r["pid"], r["tid"]].append((r["game_id"], r["game_date"]))
            teams[r["season"], r["pid"]].add(r["tid"])
    _same(players.player_team_stints(plays_df), [
        (*key, len({g for g, _ in rows}), min(d for _, d in rows), max(d for _, d in rows), len(teams[key[:2]])) for key, rows in found.items()])


def test_team_shooting_and_zones(plays_df, plays):
    months, zones = defaultdict(Counter), defaultdict(Counter)
    for r in plays:
        if r["tid"] in (0, None) or r["etype"] not in (1, 2, 3):
            continue
        month, three = months[r["tid"], r["game_date"].year, r["game_date"].month], "3pt Shot" in (r["de"] or "")
        if r["etype"] == 3:
            month.update(fta=1, ftm=r["opt1"] == 1)
            continue
        made = r["etype"] == 1
        month.update(fga=1, fgm=made, tpa=three, tpm=three and made)
        distance = None if r["locX"] is None or r["locY"] is None else math.hypot(r["locX"], r["locY"]) / 10
        zone = "three" if three else "unknown" if distance is None else "restricted" if distance < 4 else "paint" if distance < 14 else "mid"
        zones[r["season"], r["tid"], zone].update(attempts=1, made=made, points=(r["opt1"] or 0) * made)
    _same(players.team_shooting_by_month(plays_df), [
        (*key, *(x for a, b in (("fga", "fgm"), ("tpa", "tpm"), ("fta", "ftm")) for x in (n[a], n[b], _ratio(n[b], n[a])))) for key, n in months.items()])
    _same(players.shot_zone_summary(plays_df), [
        (*key, n["attempts"], n["made"], n["made"] / n["attempts"], n["points"], n["points"] / n["attempts"]) for key, n in zones.items()])


def test_clutch_shooting(plays_df, plays):
    groups = defaultdict(Counter)
    for before, r in _with_previous(plays):
        margin = abs((before["hs"] or 0) - (before["vs"] or 0)) if before else 0
        if r["etype"] in (1, 2) and r["pid"] not in (0, None) and r["p"] >= 4 and margin <= 5:
            minutes, seconds = map(int, r["cl"].split(":"))
            if minutes * 60 + seconds <= 300:
                made = r["etype"] == 1
                groups[r["season"], r["pid"]].update(attempts=1, made=made, points=(r["opt1"] or 0) * made)
    assert groups
    _same(players.clutch_shooting(plays_df), [(*key, n["attempts"], n["made"], n["made"] / n["attempts"], n["points"]) for key, n in groups.items()])


def test_not_null_columns(spark, data_root):
    odd = f"{data_root}/odd"
    rows = {tuple(row)[:2]: tuple(row)[2:] for row in star.not_null_violations(spark, odd).collect()}
    codes = star.extract_schedule(spark, odd).filter("game_code IS NULL").count()
    ids = star.extract_players(spark, odd).filter("player_id IS NULL").count()
    assert len(rows) == 5 and rows["play_fact", "pk_id"] == (0, True)
    assert rows["schedule_dim", "game_code"] == (codes, codes == 0) and rows["player_dim", "player_id"] == (ids, ids == 0)
