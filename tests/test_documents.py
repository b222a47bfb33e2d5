"""Parsing of landed documents and the choice of each game's final document."""

from __future__ import annotations

from pyspark.sql import functions as F

from courtline.operators.documents import document_plays, final_documents
from courtline.sources.documents import parse_documents
from tests.helpers import body, documents, play


def test_reasons_are_checked_in_order(spark):
    # Made-up fetches, including deliberately broken bodies (error page, cut-off JSON).
    good = body("001", "20240101/AAABBB", [[play(1)]])
    rows = [
        (1, "001", "2024-01-02 12:00:00", 404, None),
        (2, "001", "2024-01-02 12:01:00", 503, good),
        (3, "001", "2024-01-02 12:02:00", 200, None),
        (4, "001", "2024-01-02 12:03:00", 200, ""),
        (5, "001", "2024-01-02 12:04:00", 200, "<html><body>Service Unavailable</body></html>"),
        (6, "001", "2024-01-02 12:05:00", 200, good[: len(good) // 2]),
        (7, "001", "2024-01-02 12:06:00", 200, '{"g": {"gcode": "20240101/AAABBB"}}'),
        (8, "001", "2024-01-02 12:07:00", 200, '{"g": {"pd": []}}'),
        (9, "001", "2024-01-02 12:08:00", 200, "   "),
        (10, "001", "2024-01-02 12:09:00", 200, good),
    ]
    parsed = {r["doc_id"]: r for r in parse_documents(documents(spark, rows)).collect()}
    assert [parsed[i]["reason"] for i in range(1, 11)] == [
        "status", "status", "empty", "empty", "unparsable", "unparsable", "unparsable", "unparsable",
        "unparsable", None,
    ]
    assert parsed[10]["ok"] and parsed[10]["gcode"] == "20240101/AAABBB"
    assert parsed[1]["body_chars"] is None and parsed[4]["body_chars"] == 0
    assert parsed[5]["periods"] is None


def test_leaves_are_converted_leniently(spark):
    raw = (
        '{"g": {"mid": "7", "gcode": "20240101/AAABBB", "pd": [{"p": "2", "pla": ['
        '{"evt": "5", "locX": "12", "locY": "abc", "tid": 3, "pid": "9", "de": "Jump Shot: Made"},'
        '{"evt": 6, "locX": null, "locY": 1.5, "opid": "44"},'
        '{"evt": 7}]}]}}'
    )
    parsed = parse_documents(documents(spark, [(1, "001", "2024-01-02 12:00:00", 200, raw)]))
    plays = document_plays(parsed).orderBy("play_idx").collect()
    assert [(p["p"], p["evt"], p["locX"], p["locY"], p["tid"], p["pid"]) for p in plays] == [
        (2, 5, 12, None, 3, 9),
        (2, 6, None, None, None, None),
        (2, 7, None, None, None, None),
    ]
    assert plays[1]["opid"] == "44" and plays[2]["de"] is None
    assert parsed.first()["mid"] == 7


def test_final_document_is_latest_usable_fetch_with_doc_id_tie_break(spark):
    early = body("001", "20240101/AAABBB", [[play(1)]])
    late = body("001", "20240101/AAABBB", [[play(1), play(2)]])
    rows = [
        (1, "001", "2024-01-02 12:00:00", 200, early),
        (3, "001", "2024-01-03 12:00:00", 200, late),
        (2, "001", "2024-01-03 12:00:00", 200, early),
        (4, "001", "2024-01-04 12:00:00", 500, None),
        (5, "001", "2024-01-05 12:00:00", 200, "<html>"),
        (6, "002", "2024-01-02 12:00:00", 200, early),
    ]
    parsed = parse_documents(documents(spark, rows))
    chosen = {r["gid"]: r["doc_id"] for r in final_documents(parsed).select("gid", "doc_id").collect()}
    assert chosen == {"001": 3, "002": 6}
    listed = spark.createDataFrame([("002",)], "gid string")
    assert [r["doc_id"] for r in final_documents(parsed, listed).collect()] == [6]


def test_identical_plays_stay_distinct_rows(spark):
    same = play(3, etype=1, de="Shot: Made", opt1=2)
    doc = body("001", "20240101/AAABBB", [[same, same], []])
    parsed = parse_documents(documents(spark, [(1, "001", "2024-01-02 12:00:00", 200, doc)]))
    plays = document_plays(parsed)
    assert plays.count() == 2
    assert plays.select(F.countDistinct("period_idx", "play_idx")).first()[0] == 2
