"""Stored tables across refreshes, daily loads and restarts.  All rows are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from courtline.operators.documents import final_documents
from courtline.sources import documents as source
from courtline.sources import landing, parsed_store, tables
from courtline.sources.documents import fetch_status, parse_documents
from tests.helpers import body, documents, game, play, schedule_feed, write_landing


def test_an_empty_refresh_empties_the_table(spark, scratch):
    path = os.path.join(scratch, "t")
    assert tables.read_current(spark, path) is None
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "x int, day string")
    tables.replace_table(rows, path, ("day",))
    tables.replace_partitions(spark.createDataFrame([(5, "b"), (6, "c")], "x int, day string"), path, ("day",))
    assert sorted(map(tuple, tables.read_current(spark, path).collect())) == [(1, "a"), (5, "b"), (6, "c")]
    tables.replace_table(rows.limit(0), path, ("day",))
    assert tables.read_current(spark, path).count() == 0
    assert tables.read_current(spark, path).columns == ["x", "day"]
    with pytest.raises(ValueError):
        tables.replace_table(rows, path)


def test_an_unlisted_version_is_not_read(spark, scratch):
    path = os.path.join(scratch, "t")
    tables.replace_table(spark.range(3), path)
    spark.range(9).write.parquet(f"{path}/version-2-unfinished")
    assert tables.read_current(spark, path).count() == 3


def _landing(spark, folder, fetches):
    games = [game("0022100001", "20211101/VVVHHH", "2021-11-01"), game("0022100002", "20211102/VVVHHH", "2021-11-02")]
    return write_landing(spark, folder, pbp_documents=documents(spark, fetches), schedule_feed=schedule_feed(spark, [(2021, "2021-09-01T00:00:00", games)]))


def _fetch(doc_id, number, at):
    return doc_id, f"002210000{number}", at, 200, body(f"002210000{number}", f"2021110{number}/VVVHHH", [[play(1), play(2)]])


def test_batches_are_dealt_by_their_fetches(spark, scratch, monkeypatch):
    days = [f"2021-{month:02}-{day:02}T12:00:00" for month in range(1, 13) for day in range(1, 9)]
    _landing(spark, scratch, [_fetch(i, 1, at) for i, at in enumerate(days)])
    assert parsed_store.update(spark, scratch, f"{scratch}/whole", max_batches=1)
    assert [row[0] for row in tables.read_current(spark, f"{scratch}/whole").select("batch").distinct().collect()] == [0]
    monkeypatch.setattr(parsed_store, "FETCHES_A_BATCH", 40)
    assert parsed_store.update(spark, scratch, f"{scratch}/parts")
    sizes = tables.read_current(spark, f"{scratch}/parts").groupBy("batch").count().orderBy("batch").collect()
    assert [row["count"] for row in sizes] == [40, 40, 16]


def test_batches_stay_few_when_fetches_grow(spark, scratch, monkeypatch):
    monkeypatch.setattr(parsed_store, "FETCHES_A_BATCH", 2)
    _landing(spark, scratch, [_fetch(i, 1, f"2021-11-{1 + i:02}T12:00:00") for i in range(22)])
    assert parsed_store.update(spark, scratch, f"{scratch}/store")
    sizes = tables.read_current(spark, f"{scratch}/store").groupBy("batch").count().orderBy("batch").collect()
    assert [row["count"] for row in sizes] == [6, 6, 6, 4]


def test_documents_of_many_dates_are_stored_in_one_folder_of_their_batch(spark, scratch, monkeypatch):
    folder, fetches = os.path.join(scratch, "landing"), [_fetch(i, 1, f"2021-11-{1 + i:02}T12:00:00") for i in range(5)]
    _landing(spark, folder, fetches[:4])
    assert parsed_store.update(spark, folder, f"{scratch}/store")
    files = tables.read_current(spark, f"{scratch}/store").inputFiles()
    assert len({os.path.dirname(file) for file in files}) == 1
    # A store that is also partitioned by date stays so.
    monkeypatch.setattr(parsed_store, "PARTITIONS", ("fetch_date", "batch"))
    assert parsed_store.update(spark, folder, f"{scratch}/dated")
    monkeypatch.undo()
    _landing(spark, folder, fetches)
    for name in ("store", "dated"):
        assert parsed_store.update(spark, folder, f"{scratch}/{name}")
        stored = parsed_store.read(spark, f"{scratch}/{name}", folder).select("doc_id", F.col("fetch_date").cast("string")).collect()
        assert sorted(map(tuple, stored)) == [(i, f"2021-11-{1 + i:02}") for i in range(5)]


def test_reading_stored_documents_moves_none_while_all_are_landed(spark, scratch):
    folder, fetches = os.path.join(scratch, "landing"), [_fetch(i, 1, "2021-11-02T12:00:00") for i in range(3)]
    _landing(spark, folder, fetches)
    assert parsed_store.update(spark, folder, f"{scratch}/store")
    stored = parsed_store.read(spark, f"{scratch}/store", folder)
    assert stored.count() == 3 and "Join" not in stored._jdf.queryExecution().optimizedPlan().toString()


def test_final_documents_stay_in_place_when_the_choice_is_small(spark, small_dir, scratch):
    assert parsed_store.update(spark, small_dir, f"{scratch}/store")
    parsed, before = parsed_store.read(spark, f"{scratch}/store"), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8KB")
    try:
        finals = final_documents(parsed)
        plan = finals._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert finals.count() == parsed.filter("ok").select("gid").distinct().count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


# Bodies made up for the tests, many of them deliberately broken.
HEAD = '{"g":{"gcode":"20211101/AAABBB","pd":'


@pytest.mark.parametrize("text, usable, plays", [
    (HEAD + '[{"p":1,"pla":[{"evt":1}]}]}}', True, [1]),
    (" " + HEAD + '[]}}\n', True, []),
    ("{'g':{'gcode':'20211101/AAABBB','pd':[]}}", False, None),
    (HEAD + '[]}} and more', False, None),
    (HEAD + '[]}}} and more', False, None),
    (HEAD + '[]}}] and more', False, None),
    (HEAD + '[]}},{}', False, None),
    (HEAD + '[]}},1] ', False, None),
    ('{"g":{"gcode":20211101,"pd":[]}}', False, None),
    ('{"gcode":"x","g":{"gcode":20211101,"pd":[{"gcode":"x"}]}}', False, None),
    ('{"g":{"gcode":null,"pd":[]}}', False, None),
    ('{"g":{"\\u0067code":"20211101/AAABBB","pd":[]}}', True, []),
    ('{"g":{"gcode":"20211101/AAABBB","pd":{"p":1}}}', False, None),
    (HEAD + '[{"p":1,"pla":"none"}]}}', True, []),
    (HEAD + '[7,{"p":1,"pla":[5,null,{"evt":true},{"evt":2.5},{"evt":"3"}]}]}}', True, [None, None, 3]),
    (HEAD + '[{"p":1,"p":1,"pla":[{"evt":4,"evt":4}]}]}}', True, [4]),
    (HEAD + '[null,{"p":1,"pla":[null,{"evt":5}]},{"p":2,"pla":null}]}}', True, [5]),
    (HEAD + '[]}}],"b":[' + HEAD + '[]}}', False, None),
    (HEAD + '[{"p":NaN,"pla":[]}]}}', False, None),
    (HEAD + "[", False, None),
    ("[" + HEAD + "[]}}]", False, None),
    ("<html></html>", False, None),
])
def test_both_parses_agree_on_what_is_usable(spark, text, usable, plays):
    rows = spark.createDataFrame([(1, "g", None, 200, text)], landing.PBP_DOCUMENTS_SCHEMA)
    assert fetch_status(rows).first()["ok"] is usable
    parsed = parse_documents(rows).first()
    assert parsed["ok"] is usable
    assert plays == (parsed["periods"] if not usable else [play["evt"] for period in parsed["periods"] for play in period["pla"] or []])


def test_a_body_is_parsed_once(spark, tiny_dir):
    documents = landing.read_documents(spark, tiny_dir)
    for rows in (parse_documents(documents).filter("ok AND periods IS NOT NULL"), fetch_status(documents).filter("ok")):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parseJson") == 1


def test_usual_documents_are_read_without_a_value_for_each_field(spark):
    plays = '[{"p":1,"pla":[{"evt":1,"locX":%s,"locY":null,"de":"a"}]}]}}'
    rows = [(i, "g", None, 200, HEAD + plays % x) for i, x in enumerate(("12", '"-7"', "1.0", "true", '"x"'))]
    landed = spark.createDataFrame(rows, landing.PBP_DOCUMENTS_SCHEMA)
    usual = source._parsed(landed, (), source._USUAL_PERIODS).orderBy("doc_id").selectExpr("_game IS NOT NULL", "_list IS NOT NULL").collect()
    assert [tuple(row) for row in usual] == [(True, False), (True, False), (False, True), (True, False), (True, False)]
    found = [row["periods"][0]["pla"][0] for row in parse_documents(landed).orderBy("doc_id").collect()]
    assert [(play["locX"], play["locY"], play["de"]) for play in found] == [(x, None, "a") for x in (12, -7, 1, None, None)]
