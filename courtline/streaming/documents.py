"""Streaming jobs over landed play-by-play documents.

Each job reads the document table as a file stream, parses every fetch with the same map-side parser
as the batch jobs, and keeps its result in a table under a warehouse folder.  Results are maintained
in one of two exactly-once ways:

* a stateful streaming aggregation (state in the checkpoint) whose updated rows, which carry absolute
  values, replace the stored rows of their keys; or
* ``foreachBatch`` with an idempotent merge (a maximum or an anti join against what is stored), so a
  micro-batch replayed after a failure changes nothing.

A restart with the same warehouse folder resumes from the checkpoint without counting a fetch twice.
``max_files_per_trigger`` bounds the files of a micro-batch, for a landing folder with a long backlog.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from courtline.session import checkpoint_dir, work_dir
from courtline.sources import landing, tables
from courtline.sources.documents import fetch_status, parse_documents


def read_document_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The document table as a stream of fetches (a single landed file or a folder of files)."""
    path = landing.table_path(landing_dir, landing.PBP_DOCUMENTS)
    reader = spark.readStream.schema(landing.PBP_DOCUMENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _root(spark: SparkSession, warehouse_dir: str | None, job: str) -> str:
    checkpoint_dir(spark)
    return warehouse_dir.rstrip("/") if warehouse_dir else work_dir(spark, job)


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def upsert(batch: DataFrame, path: str, keys: list[str], order: list[str], partition_by: str | None = None) -> None:
    """Merge rows into a stored table, keeping per key the row greatest by ``order``.

    Taking a maximum is idempotent and order-free, so replaying a micro-batch or receiving rows out of
    order gives the same table.  With ``partition_by`` (a column the keys determine) only the partitions
    the batch touches are read, merged and overwritten; otherwise the table is rewritten as a new
    version.  Merged rows are checkpointed to cut them loose from the files they replace.

    ``batch`` is read more than once, so it should be a checkpoint or a table.
    """
    spark = batch.sparkSession
    stored = tables.read_current(spark, path)
    if stored is not None and partition_by:
        touched = batch.select(partition_by).distinct()
        stored = stored.join(touched, stored[partition_by].eqNullSafe(touched[partition_by]), "left_semi")
    combined = batch if stored is None else stored.unionByName(batch.select(*stored.columns))
    columns = combined.columns
    merged = combined.groupBy(*keys).agg(
        F.max_by(F.struct(*[c for c in columns if c not in keys]), F.struct(*order)).alias("_r")
    ).select(*keys, "_r.*").select(*columns)
    if stored is not None:
        merged = merged.checkpoint(eager=True)
    if partition_by:
        tables.replace_partitions(merged, path, (partition_by,))
    else:
        tables.replace_table(merged, path)


def _stored(spark: SparkSession, path: str, result: DataFrame) -> DataFrame:
    """The stored result of a job, without rows when no fetch has led to any."""
    stored = tables.read_current(spark, path)
    return spark.createDataFrame([], result.schema) if stored is None else stored


# --- per-fetch summaries ----------------------------------------------------------------------------


def _flat_plays(periods: Column) -> Column:
    """All plays of a document in order, each with its period and position."""
    return F.flatten(
        F.transform(
            periods,
            lambda period, i: F.transform(
                F.coalesce(period["pla"], F.array()),
                lambda play, j: F.struct(
                    play["evt"].alias("evt"), i.alias("period_idx"), j.alias("play_idx"),
                    period["p"].alias("p"), play["etype"].alias("etype"), play["hs"].alias("hs"),
                    play["vs"].alias("vs"),
                ),
            ),
        )
    )


def fetch_summaries(stream: DataFrame) -> DataFrame:
    """Usable fetches with their period, score of the play with the largest evt and last play in order."""
    parsed = parse_documents(stream).filter("ok")
    plays = _flat_plays(F.col("periods"))
    return parsed.select(
        "doc_id",
        "gid",
        "fetched_at",
        "gcode",
        F.array_max(F.transform("periods", lambda p: p["p"])).alias("period"),
        F.array_max(plays).alias("top_evt_play"),
        F.try_element_at(plays, F.lit(-1)).alias("last_play"),
    )


# --- jobs -----------------------------------------------------------------------------------------


def live_scoreboard_stream(spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Current score and period of every game, updated as fetches land (any arrival order)."""
    root = _root(spark, warehouse_dir, "live_scoreboard")
    summaries = fetch_summaries(read_document_stream(spark, landing_dir, max_files_per_trigger))
    board = summaries.groupBy("gid").agg(
        F.max_by(
            F.struct("gcode", "period", "top_evt_play", "fetched_at", "doc_id"), F.struct("fetched_at", "doc_id")
        ).alias("latest"),
        F.count("*").alias("updates"),
    ).select(
        F.col("gid").alias("game_id"),
        F.col("latest.gcode").alias("game_code"),
        F.col("latest.period").alias("period"),
        F.col("latest.top_evt_play.hs").alias("home_score"),
        F.col("latest.top_evt_play.vs").alias("visitor_score"),
        F.col("latest.fetched_at").alias("as_of"),
        F.col("latest.doc_id").alias("doc_id"),
        "updates",
    )
    path = f"{root}/scoreboard"
    writer = board.writeStream.outputMode("update").foreachBatch(
        lambda batch, _id: upsert(batch.checkpoint(eager=True), path, ["game_id"], ["as_of", "doc_id", "updates"])
    )
    _run(writer, f"{root}/checkpoints/scoreboard")
    return _stored(spark, path, board).drop("doc_id")


#: Parts of the play table; a game stays in its part, whatever its code says later on.
PLAY_BUCKETS = 64
PLAY_TABLE_COLUMNS = ["game_id", "game_code", "period", "evt", "clock", "description", "etype", "opt1",
                      "player_id", "team_id", "hs", "vs", "doc_id"]


PLAY_TABLE_SCHEMA = ("game_id string, game_code string, period int, evt int, clock string, description string, etype int, "
                     "opt1 int, player_id bigint, team_id bigint, hs int, vs int, doc_id bigint")


def stream_play_ingest(spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert plays by (game, event number) as documents stream in; later fetches correct earlier ones.

    Unusable fetches are appended to a quarantine table keyed by batch, so a replayed batch overwrites
    its own quarantine rows instead of adding them twice.
    """
    root = _root(spark, warehouse_dir, "play_ingest")
    plays_path, quarantine_path = f"{root}/plays", f"{root}/quarantine"

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        # Documents are parsed once: an unusable fetch has one row without a play beside the plays of all others.
        periods = parse_documents(batch).select(
            "doc_id", "gid", "fetched_at", "status", "ok", "reason", "body_chars", "gcode",
            F.posexplode_outer("periods").alias("period_idx", "period"),
        )
        plays = periods.select(
            "*", F.posexplode_outer("period.pla").alias("play_idx", "pl"),
        ).filter(~F.col("ok") | F.col("pl.evt").isNotNull())
        rows = plays.select(
            F.col("gid").alias("game_id"), F.col("gcode").alias("game_code"), F.col("period.p").alias("period"),
            F.col("pl.evt").alias("evt"), F.col("pl.cl").alias("clock"), F.col("pl.de").alias("description"),
            F.col("pl.etype").alias("etype"), F.col("pl.opt1").alias("opt1"), F.col("pl.pid").alias("player_id"),
            F.col("pl.tid").alias("team_id"), F.col("pl.hs").alias("hs"), F.col("pl.vs").alias("vs"), "doc_id",
            "fetched_at", "period_idx", "play_idx", F.pmod(F.xxhash64("gid"), F.lit(PLAY_BUCKETS)).cast("int").alias("bucket"),
            "status", "ok", "reason", "body_chars",
        ).checkpoint(eager=True)
        (
            rows.filter(~F.col("ok"))
            .select("doc_id", F.col("game_id").alias("gid"), "fetched_at", "status", "reason", "body_chars", F.lit(batch_id).alias("batch"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch")
            .parquet(quarantine_path)
        )
        upsert(rows.filter("ok").drop("status", "ok", "reason", "body_chars"), plays_path, ["game_id", "evt"],
               ["fetched_at", "doc_id", "period_idx", "play_idx"], "bucket")

    writer = read_document_stream(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(merge_batch)
    _run(writer, f"{root}/checkpoints/plays")
    stored = tables.read_current(spark, plays_path)
    if stored is None:
        return spark.createDataFrame([], PLAY_TABLE_SCHEMA)
    return stored.select(*PLAY_TABLE_COLUMNS)


def stream_game_completion(spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Emit each game once, from the earliest fetch whose last play ends the fourth period or later
    with unequal scores.  Append only: a game already emitted is never emitted or changed again."""
    root = _root(spark, warehouse_dir, "game_completion")
    path = f"{root}/completed"

    def emit(batch: DataFrame, batch_id: int) -> None:
        last = F.col("last_play")
        finished = fetch_summaries(batch).filter(
            (last["etype"] == 13) & (last["p"] >= 4) & (last["hs"] != last["vs"])
        )
        first = finished.groupBy("gid").agg(
            F.min_by(F.struct("fetched_at", "last_play"), F.struct("fetched_at", "doc_id")).alias("f")
        ).select(
            F.col("gid").alias("game_id"), F.col("f.fetched_at").alias("completed_at"),
            F.col("f.last_play.hs").alias("home_score"), F.col("f.last_play.vs").alias("visitor_score"),
            F.col("f.last_play.p").alias("periods"),
        )
        # Append only: each micro-batch writes its own partition, leaving out games emitted by earlier
        # batches.  A replayed batch sees the same earlier batches and rewrites the same rows.
        earlier = _read_if_exists(spark, path)
        if earlier is not None:
            earlier = earlier.filter(F.col("batch") < batch_id).select("game_id")
            first = first.join(earlier, "game_id", "left_anti")
        (
            first.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)
        )

    writer = read_document_stream(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(emit)
    _run(writer, f"{root}/checkpoints/completed")
    emitted = _read_if_exists(spark, path)
    if emitted is None:
        return spark.createDataFrame(
            [], "game_id string, completed_at timestamp, home_score int, visitor_score int, periods int"
        )
    return emitted.drop("batch")


def _read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def stream_fetch_monitor(spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly tumbling windows of fetches: volume, usable, failed and distinct games.

    No watermark is set, so no fetch is dropped as late; state holds one row per hour with the set of
    games seen in it.
    """
    root = _root(spark, warehouse_dir, "fetch_monitor")
    parsed = fetch_status(read_document_stream(spark, landing_dir, max_files_per_trigger))
    hourly = parsed.groupBy(F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count("*").alias("fetches"),
        F.count_if("ok").alias("usable"),
        F.count_if(F.col("status") != 200).alias("failed"),
        F.collect_set("gid").alias("gids"),
    ).select(F.col("w.start").alias("window_start"), "fetches", "usable", "failed",
             F.size("gids").cast("bigint").alias("games"))
    path = f"{root}/hourly"
    writer = hourly.writeStream.outputMode("update").foreachBatch(
        lambda batch, _id: upsert(batch.checkpoint(eager=True), path, ["window_start"], ["fetches"])
    )
    _run(writer, f"{root}/checkpoints/hourly")
    return _stored(spark, path, hourly)


def stream_distinct_documents(spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per distinct (game, body text) among usable fetches: its first fetch and number of copies.

    Bodies are keyed by SHA-256 digest, so state per game holds one small row per distinct document.
    """
    root = _root(spark, warehouse_dir, "distinct_documents")
    stream = read_document_stream(spark, landing_dir, max_files_per_trigger).withColumn("digest", F.sha2("body", 256))
    usable = fetch_status(stream, keep=("digest",)).filter("ok")
    distinct = usable.groupBy("gid", "digest").agg(
        F.min_by(F.struct("doc_id", "fetched_at"), F.struct("fetched_at", "doc_id")).alias("first"),
        F.count("*").alias("copies"),
    ).select(
        F.col("first.doc_id").alias("doc_id"), F.col("gid").alias("game_id"),
        F.col("first.fetched_at").alias("fetched_at"), "copies", "digest",
    )
    path = f"{root}/distinct"
    writer = distinct.writeStream.outputMode("update").foreachBatch(
        lambda batch, _id: upsert(batch.checkpoint(eager=True), path, ["game_id", "digest"], ["copies"])
    )
    _run(writer, f"{root}/checkpoints/distinct")
    return _stored(spark, path, distinct).select("doc_id", "game_id", "fetched_at", "copies")


JOBS: dict[str, Callable[..., DataFrame]] = {
    "live_scoreboard_stream": live_scoreboard_stream,
    "stream_play_ingest": stream_play_ingest,
    "stream_game_completion": stream_game_completion,
    "stream_fetch_monitor": stream_fetch_monitor,
    "stream_distinct_documents": stream_distinct_documents,
}
