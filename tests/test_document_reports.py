"""Document health reports cross-checked with plain Python over the sample table with bad fetches."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from courtline.plans import analytics, star
from courtline.sources import landing


def _usable(row) -> bool:
    if row["status"] != 200 or not row["body"]:
        return False
    try:
        doc = json.loads(row["body"])
    except ValueError:
        return False
    g = doc.get("g") if isinstance(doc, dict) else None
    return isinstance(g, dict) and isinstance(g.get("gcode"), str) and isinstance(g.get("pd"), list)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def fetches(odd_dir):
    rows = pq.read_table(landing.table_path(odd_dir, landing.PBP_DOCUMENTS)).to_pylist()
    for r in rows:
        r["usable"] = _usable(r)
        r["gcode"] = json.loads(r["body"])["g"]["gcode"] if r["usable"] else None
    return rows


@pytest.fixture(scope="module")
def schedule_gids(odd_dir):
    feed = pq.read_table(landing.table_path(odd_dir, landing.SCHEDULE_FEED)).to_pylist()
    return {g["gid"] for block in feed for g in (block["mscd"]["g"] or [])}, \
        {g["gcode"] for block in feed for g in (block["mscd"]["g"] or [])}


def test_quarantine(spark, odd_dir, fetches):
    got = {r["doc_id"]: r["reason"] for r in star.quarantine_bad_documents(spark, odd_dir).collect()}
    expected = {}
    for r in fetches:
        if r["status"] != 200:
            expected[r["doc_id"]] = "status"
        elif not r["body"]:
            expected[r["doc_id"]] = "empty"
        elif not r["usable"]:
            expected[r["doc_id"]] = "unparsable"
    assert got == expected


def test_fetch_health(spark, odd_dir, fetches):
    got = {r["fetch_date"]: tuple(r)[1:] for r in analytics.fetch_health_daily(spark, odd_dir).collect()}
    days = defaultdict(list)
    for r in fetches:
        days[r["fetched_at"].astimezone(dt.timezone.utc).date()].append(r)
    seen = defaultdict(set)
    refetch = Counter()
    for r in sorted((r for r in fetches if r["usable"]), key=lambda r: (r["fetched_at"], r["doc_id"])):
        if r["body"] in seen[r["gid"]]:
            refetch[r["fetched_at"].astimezone(dt.timezone.utc).date()] += 1
        seen[r["gid"]].add(r["body"])
    for day, rows in days.items():
        assert got[day] == (
            len(rows), sum(r["usable"] for r in rows), sum(r["status"] != 200 for r in rows),
            sum(r["status"] == 200 and not r["body"] for r in rows),
            sum(r["status"] == 200 and bool(r["body"]) and not r["usable"] for r in rows),
            len({r["gid"] for r in rows}), refetch[day],
        )
    assert set(got) == set(days)


def test_missing_and_unscheduled(spark, odd_dir, fetches, schedule_gids):
    gids, codes = schedule_gids
    usable_gids = {r["gid"] for r in fetches if r["usable"]}
    merged = {r["game_id"]: r for r in star.schedule_upsert_merge(spark, odd_dir).collect()}
    missing = {r["game_id"]: (r["fetches"], r["last_status"]) for r in star.missing_games_report(spark, odd_dir).collect()}
    expected = {}
    for gid, row in merged.items():
        if row["status"] != "PPD" and gid not in usable_gids:
            own = sorted((r for r in fetches if r["gid"] == gid), key=lambda r: (r["fetched_at"], r["doc_id"]))
            expected[gid] = (len(own), own[-1]["status"] if own else None)
    assert missing == expected
    finals = {}
    for r in sorted((r for r in fetches if r["usable"]), key=lambda r: (r["fetched_at"], r["doc_id"])):
        finals[r["gid"]] = r
    unscheduled = {r["game_id"]: r["reason"] for r in star.unscheduled_documents(spark, odd_dir).collect()}
    assert unscheduled == {
        gid: ("gid" if gid not in gids else "gcode")
        for gid, r in finals.items() if gid not in gids or r["gcode"] not in codes
    }


def test_late_documents(spark, odd_dir, fetches):
    got = {r["doc_id"]: r["days_late"] for r in analytics.late_documents_report(spark, odd_dir).collect()}
    expected = {}
    for r in fetches:
        if not r["usable"]:
            continue
        try:
            game_day = dt.datetime.strptime(r["gcode"][:8], "%Y%m%d").date()
        except ValueError:
            continue
        late = (r["fetched_at"].astimezone(dt.timezone.utc).date() - game_day).days
        if late > 2:
            expected[r["doc_id"]] = late
    assert got == expected
