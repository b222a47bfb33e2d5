"""Builders of small landing rows for tests.  All names, ids and texts here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from courtline.sources import landing

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def play(evt, etype=8, de="x", tid=1, pid=11, hs=0, vs=0, opt1=0, locx=0, locy=0, opid="", cl="10:00", mtype=0):
    return {"evt": evt, "cl": cl, "de": de, "locX": locx, "locY": locy, "opt1": opt1, "mtype": mtype,
            "etype": etype, "opid": opid, "tid": tid, "pid": pid, "hs": hs, "vs": vs}


def body(gid: str, gcode: str, periods: list[list[dict]], first_period: int = 1) -> str:
    pd_ = [{"p": first_period + i, "pla": plays} for i, plays in enumerate(periods)]
    return json.dumps({"g": {"mid": 1, "gid": gid, "gcode": gcode, "next": "", "pd": pd_}})


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (doc_id, gid, fetched_at text, status, body)."""
    data = [(d, g, ts(f), s, b) for d, g, f, s, b in rows]
    return spark.createDataFrame(data, landing.PBP_DOCUMENTS_SCHEMA)


def game(gid, gcode, gdte, home=1, visitor=2, stt="Final", an="Arena", ac="City", ast="ST"):
    return {"gid": gid, "gcode": gcode, "gdte": gdte, "an": an, "ac": ac, "ast": ast, "stt": stt,
            "h": {"tid": home, "ta": "HHH"}, "v": {"tid": visitor, "ta": "VVV"}}


def schedule_feed(spark: SparkSession, blocks: list[tuple]) -> DataFrame:
    """blocks: (season, published_at text, [game dicts] or None)."""
    data = [(season, ts(pub), {"mon": "Month", "g": games}) for season, pub, games in blocks]
    return spark.createDataFrame(data, landing.SCHEDULE_FEED_SCHEMA)


def write_landing(spark: SparkSession, folder: str, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(landing.table_path(folder, name))
    return folder
