"""A stored copy of the landed documents in typed columns, in which every fetch is parsed once.

An update parses the fetches that the store lacks and no others.  The stored rows themselves are the record of
progress: an update that stops half-way leaves rows that the next one skips, and a fetch that lands late is taken in
whatever its time.  Rows are partitioned by the batch that wrote them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.dates import utc_date
from courtline.session import stored_once
from courtline.sources import landing, tables
from courtline.sources.documents import PARSED_COLUMNS, parse_documents

PARTITIONS = ("batch",)
#: Fetches of a batch: enough to keep a cluster busy, few enough to parse again after a stop.
FETCHES_A_BATCH = 50_000
#: Landed files need not be in the order of time, and then every batch reads the bodies of all of them.  An update
#: therefore has at most so many batches, however many fetches there are.
MOST_BATCHES = 4


def _midnight(day: dt.date) -> Column:
    return F.lit(dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc))


def _batches(fetches: dict[dt.date, int], dates_per_batch: int | None) -> list[list[dt.date | None]]:
    """The dates in order, dealt to batches by their number or by their fetches."""
    batches: list[list[dt.date | None]] = []
    held, enough = 0, max(FETCHES_A_BATCH, -(-sum(fetches.values()) // MOST_BATCHES))
    for day in sorted(fetches):
        if not batches or (len(batches[-1]) == dates_per_batch if dates_per_batch else held >= enough):
            batches.append([])
            held = 0
        batches[-1].append(day)
        held += fetches[day]
    return batches


def update(spark: SparkSession, landing_dir: str, path: str, dates_per_batch: int | None = None, max_batches: int | None = None) -> bool:
    """Parse the landed fetches that the store lacks, in batches of fetch dates, the earliest first.

    A batch takes ``dates_per_batch`` dates, or by default as many as have :data:`FETCHES_A_BATCH` fetches, or more to
    keep to :data:`MOST_BATCHES`: a few dates often lie in a single landed file, which only one task can read.

    Only the ids and times of landed fetches are read to find them; each batch reads bodies within a range of times,
    which reaches the scan.  Bodies are dealt to tasks as text, which is much smaller than parsed documents, and those are
    written where they are parsed.  Returns whether every landed fetch is stored, which ``max_batches`` may prevent.
    """
    version, store = tables.latest(spark, path), tables.read_current(spark, path)
    partition_by = PARTITIONS if version is None else version.partition_by
    documents, number = landing.read_documents(spark, landing_dir), 0
    if store is not None:
        # Listed in files of its own, as batches are added to the store while they are looked up.
        known = store.select("doc_id").checkpoint(eager=True)
        documents = documents.join(known, "doc_id", "left_anti")
        number = 1 + (store.select(F.max("batch")).first()[0] or 0)
    counts = dict(documents.groupBy(utc_date(F.col("fetched_at"))).count().collect())
    batches = _batches({day: n for day, n in counts.items() if day is not None}, dates_per_batch)
    batches += [[None]] if None in counts else []
    for done, batch in enumerate(batches):
        if done == max_batches:
            return False
        at = F.col("fetched_at")
        within = at.isNull() if batch[0] is None else (at >= _midnight(batch[0])) & (at < _midnight(batch[-1] + dt.timedelta(days=1)))
        parsed = parse_documents(documents.filter(within).hint("rebalance", "doc_id")).withColumns({
            "fetch_date": utc_date(at), "batch": F.lit(number + done)})
        tables.replace_partitions(parsed, path, partition_by)
    return True


def read(spark: SparkSession, path: str, landing_dir: str | None = None) -> DataFrame:
    """The stored documents, with the columns of :func:`courtline.sources.documents.parse_documents` and fetch_date.

    With ``landing_dir`` only fetches that are still landed there.
    """
    store = tables.read_current(spark, path)
    if store is None:
        raise ValueError(f"no parsed documents are stored in {path}")
    if landing_dir is not None:
        landed = landing.read_table(spark, landing_dir, landing.PBP_DOCUMENTS).select("doc_id")
        # Hardly any fetch is ever taken away, and a join with all that are landed would move every document.
        gone = stored_once(store.select("doc_id").join(landed, "doc_id", "left_anti"), "fetches-gone")
        store = store.filter(F.col("doc_id").isNotNull())
        store = store if gone.isEmpty() else store.join(gone, "doc_id", "left_anti")
    return store.select(*PARSED_COLUMNS, "fetch_date")
