"""Dashboard queries and player feed analytics on small built inputs (all names and ids are made up)."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from courtline.operators import roster
from courtline.sources import landing

FACT = "pk_id long, game_code string, game_date date, description string, event_type string, locX int, " \
       "locY int, make_type string, player_id string, team_id string"
PLAYERS = ", ".join(f"{c} string" for c in [
    "first_name", "last_name", "player_id", "team_id", "jersey", "isActive", "position", "height_feet",
    "height_inches", "weight_pound", "date_of_birth", "college_name", "country", "draft_team_id",
    "draft_pick_num", "draft_round", "draft_season_year"])


def _fact(spark, rows):
    return spark.createDataFrame(
        [(i, "c", d, de, et, x, y, "0", pid, tid) for i, (d, de, et, x, y, pid, tid) in enumerate(rows)], FACT
    )


def _player(pid, first, last, team="7", position="G", college="U"):
    return (first, last, pid, team, "1", "True", position, "6", "5", "200", "1990-01-01", college, "X", None, None, None, None)


def _feed(spark, rows):
    base = dict(published_at=dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc), first_name="A", last_name="B",
                team_id="7", jersey="1", is_active=True, pos="G", height_feet="6", height_inches="5",
                weight_pounds="200", date_of_birth_utc="1990-10-02", college_name="U", country="X",
                draft=None, teams=None)
    return spark.createDataFrame([{**base, **r} for r in rows], landing.PLAYER_FEED_SCHEMA)


def test_history_versions_and_gaps(spark):
    feed = _feed(spark, [
        {"person_id": "1", "season": 2021}, {"person_id": "1", "season": 2022},
        {"person_id": "1", "season": 2022},
        {"person_id": "1", "season": 2023, "team_id": "8"},
        {"person_id": "1", "season": 2023, "team_id": "8", "jersey": "9"},
        {"person_id": "1", "season": 2025, "team_id": "8", "jersey": "9"},
        {"person_id": "2", "season": 2024, "pos": None}, {"person_id": "2", "season": 2025, "pos": None},
    ])
    rows = [(r["person_id"], r["valid_from"], r["valid_to"], r["team_id"], r["jersey"], r["is_current"])
            for r in roster.player_history_scd2(feed).orderBy("person_id", "valid_from").collect()]
    assert rows == [("1", 2021, 2022, "7", "1", False), ("1", 2023, 2023, "8", "9", False),
                    ("1", 2025, 2025, "8", "9", True), ("2", 2024, 2025, "7", "1", True)]
    history = roster.player_history_scd2(feed.filter("season < 2025"))
    merged = roster.merge_into_history(feed.filter("season = 2025"), history)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, roster.player_history_scd2(feed).collect()))
    again = roster.merge_into_history(feed.filter("season = 2025"), merged)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_measurements_and_age(spark):
    feed = _feed(spark, [{"person_id": "1", "season": 2024, "first_name": " Ann\u00a0", "last_name": "de  la Cruz",
                          "height_feet": " 6", "height_inches": "x", "weight_pounds": "\t210 ",
                          "date_of_birth_utc": "1990-10-02"},
                         {"person_id": "2", "season": 2024, "date_of_birth_utc": "1990-10-01", "height_inches": "0"}])
    rows = {r["person_id"]: r for r in roster.player_measurements_clean(feed).collect()}
    assert rows["1"]["full_name"] == "Ann de la Cruz" and rows["1"]["height_in"] is None
    assert rows["1"]["weight_lb"] == 210 and rows["1"]["age"] == 33
    assert rows["2"]["age"] == 34 and rows["2"]["height_in"] == 72


def test_name_lookup_normalises(spark):
    feed = _feed(spark, [{"person_id": "1", "season": 2024, "first_name": "Ｊosé", "last_name": "Müller  Straße"},
                         {"person_id": "2", "season": 2024, "first_name": "Ann", "last_name": "Lee"}])
    assert [r["person_id"] for r in roster.player_name_lookup(feed, "  MÜLLER strasse ").collect()] == ["1"]
    assert sorted(r["person_id"] for r in roster.player_name_lookup(feed, "").collect()) == ["1", "2"]
    assert roster.player_name_lookup(feed, "jose").count() == 0


def test_an_empty_name_query_finds_people_without_a_name(spark, data_root):
    from courtline.sources import landing

    feed = landing.read_player_feed(spark, os.path.join(data_root, "odd"))
    people = feed.filter("person_id is not null").select("person_id").distinct().count()
    assert roster.player_name_lookup(feed, " ").count() == people


def test_shot_kind_words_hold_no_part_of_a_name(spark):
    from courtline.operators.models import _kind_words

    # Made-up descriptions.
    rows = spark.createDataFrame([("[AAA 2-0] la Joino Jr. Step Back Jump Shot: Made (2 PTS)",), ("[AAA] Kaoux 3pt Shot: Missed",), (None,)], "de string")
    assert [r[0] for r in rows.select(_kind_words(rows.de)).collect()] == [["step", "back", "jump", "shot"], ["3pt", "shot"], []]
