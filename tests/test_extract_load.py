"""Feed flattening, star-schema loads and cross-check SQL comparisons on the sample tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pandas as pd
import pytest

from courtline.operators import  extract, load, schedule
from courtline.plans import star
from courtline.sources import landing
from tests.helpers import game, schedule_feed


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in (landing.SCHEDULE_FEED, landing.PLAYER_FEED, landing.TEAM_FEED, landing.PBP_DOCUMENTS):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{landing.table_path(folder, name)}')")
    return con


def _same_rows(spark_df, expected: pd.DataFrame) -> None:
    date_columns = [f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"]
    got = spark_df.toPandas()
    got = got[list(expected.columns)]
    for frame in (got, expected):
        for c in frame.columns:
            if str(frame[c].dtype).startswith("datetime64"):
                frame[c] = pd.to_datetime(frame[c], utc=True).dt.tz_localize(None)
            if c in date_columns:
                frame[c] = pd.to_datetime(frame[c]).dt.date
    def canonical(value):
        if isinstance(value, float) and value.is_integer():
            return str(int(value))
        if isinstance(value, float):
            return f"{value:.9g}"
        return str(value)

    def key(frame: pd.DataFrame) -> pd.DataFrame:
        text = frame.astype(object).where(frame.notna(), None).map(canonical)
        return text.sort_values(list(text.columns)).reset_index(drop=True)

    pd.testing.assert_frame_equal(key(got), key(expected), check_dtype=False)


def test_schedule_dates_and_rejects(spark):
    feed = schedule_feed(
        spark,
        [
            (2023, "2023-08-01 00:00:00", [game("0022300001", "20231024/AAABBB", "2023-10-24"),
                                           game("0022300002", "20231025/AAABBB", "10/25/2023"),
                                           game("0022300003", "20231026/AAABBB", "2023/10/26"),
                                           game("0022300004", "20231027/AAABBB", None),
                                           game("0022300001", "20231024/AAABBB", "2023-10-24")]),
            (2023, "2023-08-02 00:00:00", None),
            (2023, "2023-08-03 00:00:00", []),
        ],
    )
    rows = schedule.extract_schedule(feed).orderBy("game_id").collect()
    assert [(r["game_id"], r["game_date"]) for r in rows] == [
        ("0022300001", dt.date(2023, 10, 24)),
        ("0022300001", dt.date(2023, 10, 24)),
        ("0022300002", dt.date(2023, 10, 25)),
        ("0022300003", None),
        ("0022300004", None),
    ]
    assert [r["gid"] for r in schedule.schedule_date_rejects(feed).collect()] == ["0022300003"]


def test_merge_prefers_played_listing_then_latest_pull(spark):
    feed = schedule_feed(
        spark,
        [
            (2024, "2024-08-01 00:00:00", [game("0022400001", "20250110/AAABBB", "2025-01-10", stt="PPD")]),
            (2024, "2024-07-01 00:00:00", [game("0022400001", "20250301/AAABBB", "2025-03-01")]),
            (2024, "2024-09-01 00:00:00", [game("0022400002", "20250105/AAABBB", "2025-01-05", an="Old")]),
            (2024, "2024-09-02 00:00:00", [game("0022400002", "20250105/AAABBB", "2025-01-05", an="New")]),
        ],
    )
    merged = {r["game_id"]: r for r in schedule.schedule_upsert_merge(feed).collect()}
    assert merged["0022400001"]["game_code"] == "20250301/AAABBB"
    assert merged["0022400002"]["arena"] == "New"
    # Merging the stored result with the feed again changes nothing.
    again = schedule.schedule_upsert_merge(feed, stored=schedule.schedule_upsert_merge(feed))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.values()))


def test_players_blank_text_becomes_null_word(spark):
    # Made-up player records.
    base = dict(person_id="1", season=2024, published_at=dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc),
                first_name="Ann", last_name="Lee ", team_id="", jersey=" \t", is_active=False, pos=" ",
                height_feet="6", height_inches=None, weight_pounds="200", date_of_birth_utc="1990-01-01",
                college_name="None", country="X", draft=None, teams=None)
    feed = spark.createDataFrame([base, {**base, "season": 2023}], landing.PLAYER_FEED_SCHEMA)
    row = extract.extract_players(feed, 2024).collect()
    assert len(row) == 1
    r = row[0]
    assert (r["last_name"], r["team_id"], r["jersey"], r["position"], r["height_inches"]) == ("Lee ", "null", "null", "null", None)
    assert r["isActive"] == "False" and r["draft_team_id"] is None and r["college_name"] == "None"


def test_team_tricodes(spark):
    rows = [("1", True, "c", "f", "ABC ", "n", "E", "D"), ("2", True, "c", "f", "AB ", "n", "E", "D"),
            ("3", None, "c", "f", None, None, None, None), ("4", False, "c", "f", "ABCD", "n", None, None)]
    feed = spark.createDataFrame(rows, landing.TEAM_FEED_SCHEMA)
    assert [(r["team_id"], r["tricode"]) for r in extract.extract_teams(feed).collect()] == [("1", "ABC")]
    assert sorted(r["team_id"] for r in extract.team_tricode_rejects(feed).collect()) == ["2", "3", "4"]


def rows_without_key(fact, columns):
    return fact.select(*columns).collect()


def test_fact_multiplies_duplicate_codes_and_drops_undated(spark):
    plays = spark.createDataFrame(
        [("d1", "A", "1", 1, 2, "1", "9", "7")] * 2 + [("d2", "B", "2", None, None, "1", "9", "7"),
                                                      ("d3", "C", "1", 0, 0, "0", "0", "0")],
        "description string, game_code string, event_type string, locX int, locY int, make_type string, "
        "player_id string, team_id string",
    )
    sched = spark.createDataFrame(
        [("g1", "A", dt.date(2024, 1, 1), "a", "c", "s"), ("g1", "A", dt.date(2024, 1, 1), "a", "c", "s"),
         ("g2", "B", None, "a", "c", "s")],
        "game_id string, game_code string, game_date date, arena string, city string, state string",
    )
    fact = load.play_fact(plays, sched)
    rows = fact.collect()
    assert len(rows) == 4 and {r["game_code"] for r in rows} == {"A"}
    assert len({r["pk_id"] for r in rows}) == 4 and all(r["pk_id"] is not None for r in rows)
    marked = load.play_outcomes(plays, sched)
    assert sorted((r["game_code"], r["outcome"], len(r["dates"] or [])) for r in marked.collect()) == [
        ("A", "loaded", 2), ("A", "loaded", 2), ("B", "null game date", 0), ("C", "no schedule row", 0)]
    dated = load.dated_plays(marked.filter("outcome = 'loaded'"))
    assert sorted(map(repr, dated.collect())) == sorted(map(repr, rows_without_key(fact, dated.columns)))


def test_fact_keys_are_unique_on_sample(spark, small_dir):
    fact = star.load_play_fact(spark, small_dir)
    stats = fact.selectExpr("count(*) AS n", "count(DISTINCT pk_id) AS k", "count_if(pk_id IS NULL) AS z").first()
    assert stats["n"] == stats["k"] and stats["z"] == 0


def test_merging_pulls_one_by_one_equals_all_at_once(spark, data_root):
    feed = landing.read_schedule_feed(spark, os.path.join(data_root, "odd"))
    pulls = [r[0] for r in feed.select("published_at").distinct().orderBy("published_at").collect()]
    stored = None
    for pulled in pulls:
        stored = schedule.schedule_upsert_merge(feed.filter(feed.published_at == pulled), stored).checkpoint(eager=True)
    at_once = schedule.schedule_upsert_merge(feed)
    key = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
    assert key(stored) == key(at_once)


def test_landed_json_feed_reads_like_the_table(spark, data_root, scratch):
    import json

    import pyarrow.parquet as pq

    source = os.path.join(data_root, "odd")
    rows = pq.read_table(landing.table_path(source, landing.SCHEDULE_FEED)).to_pylist()
    folder = os.path.join(scratch, "schedule_json")
    os.makedirs(folder)
    for i, row in enumerate(rows):
        document = {**row, "published_at": row["published_at"].isoformat()}
        with open(os.path.join(folder, f"block-{i:03d}.json"), "w", encoding="utf-8") as handle:
            json.dump(document, handle, indent=2, ensure_ascii=False)
    from_json = landing.read_json_feed(spark, folder, landing.SCHEDULE_FEED_SCHEMA)
    key = lambda df: sorted((tuple(r) for r in schedule.extract_schedule(df).collect()), key=repr)
    assert key(from_json) == key(landing.read_schedule_feed(spark, source))
