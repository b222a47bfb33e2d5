"""Streaming jobs: results over a landing folder of several files, arrival order and restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from courtline.operators.documents import final_documents
from courtline.sources import landing
from courtline.sources.documents import fetch_status, parse_documents
from courtline.streaming import documents as streams


def _split_landing(source_dir: str, target_dir: str, parts: int, reverse: bool = False) -> str:
    """Copy the document table as several files (optionally newest first) to stream them in batches."""
    table = pq.read_table(landing.table_path(source_dir, landing.PBP_DOCUMENTS))
    order = sorted(range(table.num_rows), key=lambda i: table["fetched_at"][i].as_py(), reverse=reverse)
    table = table.take(order)
    folder = landing.table_path(target_dir, landing.PBP_DOCUMENTS)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return target_dir


def _rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


@pytest.fixture(scope="module")
def landed(tiny_dir, tmp_path_factory):
    return _split_landing(tiny_dir, str(tmp_path_factory.mktemp("landing")), parts=4, reverse=True)


def test_scoreboard_matches_batch_and_survives_restart(spark, tiny_dir, landed, scratch):
    first = _rows(streams.live_scoreboard_stream(spark, landed, scratch), ["game_id"])
    again = _rows(streams.live_scoreboard_stream(spark, landed, scratch), ["game_id"])
    assert first == again
    docs = landing.read_documents(spark, tiny_dir)
    usable = fetch_status(docs).filter("ok")
    counts = {r["gid"]: r["n"] for r in usable.groupBy("gid").agg(F.count("*").alias("n")).collect()}
    finals = {r["gid"]: r for r in final_documents(parse_documents(docs), status=fetch_status(docs)).collect()}
    assert {row[0] for row in first} == set(finals)
    for game_id, game_code, period, home, visitor, as_of, updates in first:
        assert game_code == finals[game_id]["gcode"]
        assert updates == counts[game_id]
        assert period == max(p["p"] for p in finals[game_id]["periods"])


def test_play_ingest_keeps_latest_version_of_each_event(spark, landed, scratch):
    first = _rows(streams.stream_play_ingest(spark, landed, scratch), ["game_id", "evt"])
    again = _rows(streams.stream_play_ingest(spark, landed, scratch), ["game_id", "evt"])
    assert first == again
    assert len({(r[0], r[3]) for r in first}) == len(first)


def test_completion_emits_each_game_once(spark, tiny_dir, landed, scratch):
    rows = _rows(streams.stream_game_completion(spark, landed, scratch), ["game_id"])
    assert len({r[0] for r in rows}) == len(rows)
    ordered = _split_landing(tiny_dir, os.path.join(scratch, "ordered"), parts=3)
    in_order = _rows(streams.stream_game_completion(spark, ordered, os.path.join(scratch, "o")), ["game_id"])
    assert {r[0] for r in rows} == {r[0] for r in in_order}


def test_fetch_monitor_and_distinct_documents(spark, tiny_dir, landed, scratch):
    hourly = streams.stream_fetch_monitor(spark, landed, scratch)
    docs = landing.read_documents(spark, tiny_dir)
    assert hourly.agg(F.sum("fetches")).first()[0] == docs.count()
    distinct = streams.stream_distinct_documents(spark, landed, scratch)
    usable = fetch_status(docs).filter("ok").count()
    assert distinct.agg(F.sum("copies")).first()[0] == usable
    expected = docs.join(fetch_status(docs).filter("ok").select("doc_id"), "doc_id").select("gid", "body").distinct().count()
    assert distinct.count() == expected


def test_fetch_monitor_matches_hourly_counts(spark, tiny_dir, landed, scratch):
    import datetime as dt
    from collections import defaultdict

    got = {r["window_start"]: (r["fetches"], r["usable"], r["failed"], r["games"])
           for r in streams.stream_fetch_monitor(spark, landed, os.path.join(scratch, "m")).collect()}
    status = {r["doc_id"]: r["ok"] for r in fetch_status(landing.read_documents(spark, tiny_dir)).collect()}
    rows = pq.read_table(landing.table_path(tiny_dir, landing.PBP_DOCUMENTS)).to_pylist()
    hours = defaultdict(list)
    for r in rows:
        hours[r["fetched_at"].astimezone(dt.timezone.utc).replace(minute=0, second=0, microsecond=0)].append(r)
    expected = {
        hour: (len(rs), sum(status[r["doc_id"]] for r in rs), sum(r["status"] != 200 for r in rs), len({r["gid"] for r in rs}))
        for hour, rs in hours.items()
    }
    as_utc = {k.replace(tzinfo=dt.timezone.utc) if k.tzinfo is None else k: v for k, v in got.items()}
    if spark.conf.get("spark.sql.session.timeZone") == "UTC":
        assert as_utc == expected
    else:
        assert sorted(as_utc.values()) == sorted(expected.values())


@pytest.mark.parametrize("job", [streams.stream_play_ingest, streams.stream_distinct_documents])
def test_one_file_at_a_time_gives_the_same_table(spark, landed, tmp_path, job):
    at_once = job(spark, landed, str(tmp_path / "at-once"))
    one_by_one = job(spark, landed, str(tmp_path / "one-by-one"), max_files_per_trigger=1)
    batches = [name for folder, _, names in os.walk(tmp_path / "one-by-one") if os.path.basename(folder) == "commits" for name in names if name.isdigit()]
    assert len(batches) >= 4
    columns = at_once.columns
    assert sorted(map(str, one_by_one.select(columns).collect())) == sorted(map(str, at_once.collect()))


def test_play_ingest_parses_each_fetch_once(spark, small_dir, tmp_path, monkeypatch):
    parsed, parse = spark.sparkContext.accumulator(0), streams.parse_documents

    @F.udf("boolean")
    def counted(doc_id):
        parsed.add(1)
        return True

    monkeypatch.setattr(streams, "parse_documents", lambda fetches: parse(fetches.filter(counted.asNondeterministic()("doc_id"))))
    plays = streams.stream_play_ingest(spark, small_dir, str(tmp_path))
    fetches = landing.read_documents(spark, small_dir)
    assert plays.count() > 0 and parsed.value == fetches.count()
    unusable = fetch_status(fetches).filter("not ok").select("doc_id", "gid", "status", "reason", "body_chars")
    stored = spark.read.parquet(f"{tmp_path}/quarantine").select(unusable.columns)
    assert sorted(map(str, stored.collect())) == sorted(map(str, unusable.collect())) != []
