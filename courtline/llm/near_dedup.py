"""Near-duplicate documents by word shingles: MinHash bands and odd sketches propose, whole sets confirm."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm import words
from courtline.llm.similar_sets import exact_groups, loose_groups, signatures
from courtline.llm.tables import unused, written

#: 24 bands of 5 samples: sets with similarity 0.8 share none in 1 of 14,000 cases, with 0.85 in 1 of a million.
BANDS, ROWS = 24, 5


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(index of the first text, sets) for slices of texts; a set holds the sorted hashes of distinct shingles.

    A text with fewer words than ``size`` has one shingle of all its words; one without words has none.
    """
    for low, data, offsets in words.slices(texts):
        found = words.words(data, offsets, words.NOT_SPACE)
        joined = words.shingles(found.hashes, size)
        sets = []
        for begin, end in zip(found.first[:-1], found.first[1:], strict=True):
            own = joined[begin : end - size + 1] if end - begin >= size else words.shingles(found.hashes[begin:end], end - begin) if end > begin else joined[:0]
            sets.append(np.unique(own))
        yield low, sets


def set_id(shingles: np.ndarray) -> int:
    """A signed 64-bit hash of a whole set."""
    return int(words.mix(words.mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _features(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, node, keys, sketch) for each row; the node is its set's hash, null for an empty set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, sets in shingle_sets(batch.column("text"), size):
                full = [s for s in sets if len(s)]
                keys, sketches = signatures(np.concatenate(full), np.cumsum([0, *map(len, full[:-1])]), BANDS, ROWS) if full else ((), ())
                rest = iter(zip(map(set_id, full), keys, sketches, strict=True))
                rows = [next(rest) if len(s) else (None, None, None) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([r[0] for r in rows], pa.int64()),
                     pa.array([None if r[1] is None else r[1].view(np.int64) for r in rows], pa.list_(pa.int64())),
                     pa.array([None if r[2] is None else r[2].tobytes() for r in rows], pa.binary())],
                    ["doc_id", "n_shingles", "node", "keys", "sketch"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, node bigint, keys array<bigint>, sketch binary")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Documents are linked when 100 * shared >= ``percent`` * all distinct shingles of ``size`` words, lower-cased (A-Z).
    The component is the smallest doc_id that links lead to, and that document is kept.  A null or empty text, or one
    without words, is linked with nothing.  A row without an id takes part but names no component: it is kept, and
    its component_id is null, unless its group has a document with an id.  Rows that share an id and a text get
    the same result each.
    """
    features = written(_features(docs, size), "shingle-features")
    # Copies have one set: from here on there is one row for all of them.
    sets = features.filter(F.col("node").isNotNull()).groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("keys").alias("keys"), F.any_value("sketch").alias("sketch"))
    sets = written(sets, "shingle-sets")
    groups = loose_groups(sets, percent / 100, BANDS * ROWS)
    wanted = groups.join(sets.select("node", "doc_id"), "node").filter(F.col("doc_id").isNotNull())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, found in shingle_sets(batch.column("text"), size):
                part = batch.slice(low, len(found))
                same = [len(s) > 0 and set_id(s) == node for s, node in zip(found, part.column("node").to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("node").filter(pa.array(same)), part.column("group").filter(pa.array(same)),
                     pa.array([s.tobytes() for s, right in zip(found, same, strict=True) if right], pa.binary())],
                    ["node", "group", "content"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(wanted, "doc_id").select("node", "group", "text")
    members = written(texts.mapInArrow(run, "node bigint, group bigint, content binary"), "shingle-members")
    linked = exact_groups(members, percent, lambda rows: [np.frombuffer(row, np.uint64) for row in rows])
    owners = sets.select("node", "doc_id").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = owners.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = owners.join(least, "component").select("node", "component_id")
    alone = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return features.select("doc_id", "n_shingles", "node").join(named, "node", "left").select(
        "doc_id", "n_shingles", alone.alias("component_id"),
        F.coalesce(F.col("doc_id") == alone, alone.isNull()).alias("kept"))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, without near-duplicates of documents with smaller ids.

    Of rows that share an id and a text one stays.  Rows without an id stay.
    """
    dropped = near_duplicates(docs, size, percent).filter(~F.col("kept")).select("doc_id").distinct()
    key = unused("row_of_text", docs.columns)
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("text")
    once = docs.join(dropped, "doc_id", "left_anti").withColumn(key, F.row_number().over(same))
    return once.filter((F.col(key) == 1) | F.col("doc_id").isNull()).select(docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document: three-word shingles of which at least 85 in 100 are shared."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), size=3, percent=85)
