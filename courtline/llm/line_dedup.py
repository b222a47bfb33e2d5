"""Repeated lines across a corpus, also when they differ a little, of which one each is kept.

Equal lines are found by the hash of their whole text, however short they are.  Longer lines are also compared by their
character shingles: MinHash bands propose pairs, their exact Jaccard similarity confirms them, and connected components
make groups.  Of each group the first line in the order of documents stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import words
from courtline.llm.similar_sets import exact_groups, filter_of, likely_among, loose_groups, signatures
from courtline.llm.tables import unused, written

#: Characters of a shingle.
SHINGLE = 10
#: Lines with fewer characters, without the white space around them, have too few shingles to be alike: only equal ones are copies.
LEAST_CHARS = 30
#: 18 bands of 4 samples: lines with similarity 0.8 share none in 1 of 13,000 cases.
BANDS, ROWS = 18, 4
PERCENT = 80


class Lines:
    """The lines of a slice of texts that are not blank."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, (self.sums, self.down) = data, words.running_sums(data)
        breaks = np.flatnonzero(data == 0x0A)
        starts = np.concatenate([offsets[:-1], breaks + 1])
        text = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, side="right") - 1])
        order = np.lexsort((starts, text))  # the end of a text and the begin of the next are one place
        starts, text = starts[order], text[order]
        ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, starts)], offsets[text + 1])
        number = np.arange(len(text)) - np.searchsorted(text, text)
        solid = np.append(np.flatnonzero(words.NOT_SPACE[data]), len(data))
        begin = np.minimum(solid[np.searchsorted(solid, starts)], ends)
        end = np.clip(solid[np.maximum(np.searchsorted(solid, ends) - 1, 0)] + 1, begin, ends)
        #: Where characters begin, and the place of each line's first and last among them.
        self.chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        first, last = np.searchsorted(self.chars, begin), np.searchsorted(self.chars, end)
        some = last > first
        self.text, self.number, self.first, self.last = text[some], number[some], first[some], last[some]
        self.begin, self.end = begin[some], end[some]
        self.hashes = words.hash_runs(self.sums, self.down, self.begin, self.end).view(np.int64)

    def distinct_long(self) -> np.ndarray:
        """The first of each group of equal lines that are long enough for shingles, in the order of their hashes."""
        long = np.flatnonzero(self.last - self.first >= LEAST_CHARS)
        return long[np.unique(self.hashes[long], return_index=True)[1]]

    def shingles(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the shingles of the chosen lines, one line after another, and where each line's begin."""
        counts = self.last[chosen] - self.first[chosen] - SHINGLE + 1
        first = np.cumsum(counts) - counts
        places = np.repeat(self.first[chosen] - first, counts) + np.arange(counts.sum())
        return words.hash_runs(self.sums, self.down, self.chars[places], self.chars[places + SHINGLE]), first


def _line_features(docs: DataFrame) -> DataFrame:
    """(doc_id, row_key, line, node, keys, sketch) for each line that is not blank; equal lines have one node.

    Only long lines have keys and a sketch, and of equal ones in a slice of texts only the first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, data, offsets in words.slices(batch.column("text")):
                lines = Lines(data, offsets)
                if not len(lines.hashes):
                    continue
                chosen = lines.distinct_long()
                keys, sketches = signatures(*lines.shingles(chosen), BANDS, ROWS)
                place = np.full(len(lines.hashes), -1)
                place[chosen] = np.arange(len(chosen))
                taken = pa.array(place, mask=place < 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(lines.text + low)), batch.column("row_key").take(pa.array(lines.text + low)),
                     pa.array(lines.number.astype(np.int32)), pa.array(lines.hashes),
                     pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())).take(taken),
                     pa.array([sketch.tobytes() for sketch in sketches], pa.binary()).take(taken)],
                    ["doc_id", "row_key", "line", "node", "keys", "sketch"])

    return docs.mapInArrow(run, "doc_id bigint, row_key bigint, line int, node bigint, keys array<bigint>, sketch binary")


def _texts_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, content) of lines that may be among ``nodes``; a bitmap keeps nearly all others from being moved."""
    shared = docs.sparkSession.sparkContext.broadcast(filter_of(nodes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in words.slices(batch.column("text")):
                lines = Lines(data, offsets)
                first = lines.distinct_long()
                nodes = lines.hashes[first]
                likely = likely_among(shared.value, nodes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[likely]), pa.array([data[lines.begin[i] : lines.end[i]].tobytes() for i in first[likely]], pa.binary())],
                    ["node", "content"])

    return docs.select("text").mapInArrow(run, "node bigint, content binary")


def _shingle_sets(rows: list[bytes]) -> list[np.ndarray]:
    data = np.frombuffer(b"".join(rows), np.uint8)
    ends = np.cumsum([0, *map(len, rows)])
    sets = []
    sums, down = words.running_sums(data)
    for begin, end in zip(ends[:-1], ends[1:], strict=True):
        chars = np.append(np.flatnonzero((data[begin:end] & 0xC0) != 0x80) + begin, end)
        sets.append(np.unique(words.hash_runs(sums, down, chars[:-SHINGLE], chars[SHINGLE:])))
    return sets


def without_repeated_lines(docs: DataFrame, removed: str = "removed_lines") -> DataFrame:
    """``docs`` without the lines that repeat earlier ones, and with a column ``removed`` that counts them, in
    place of one with that name.

    Lines end at a line feed.  Two are the same when, without the white space around them and in lower case (A-Z), they
    are equal or, from 30 characters on, at least 0.8 of their distinct shingles of 10 characters are shared.  Of each
    group that such pairs link, the first line stays, in the order of doc_id, then of lines; rows without an id come
    first.  Blank lines stay.  A null or empty text stays as it is.  Rows that share an id and a text are one document
    and lose the same lines.  Other columns are unchanged.
    """
    docs = docs.drop(removed)
    key = unused("row_key", docs.columns)
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    plain = keyed.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(key).alias("row_key"), "text")
    lines = written(_line_features(plain), "line-features")
    groups = loose_groups(lines.filter(F.col("keys").isNotNull()).select("node", "keys", "sketch"), PERCENT / 100, BANDS * ROWS)
    groups = written(groups, "line-groups")
    members = _texts_of(plain, groups).join(groups, "node").groupBy("node").agg(
        F.any_value("group").alias("group"), F.any_value("content").alias("content"))
    linked = exact_groups(written(members, "line-texts"), PERCENT, _shingle_sets)

    place = F.struct("doc_id", "row_key", "line")
    firsts = lines.groupBy("node").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    owners = firsts.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    kept = owners.groupBy("component").agg(F.min("first").alias("kept"), F.sum("n").alias("n")).filter(F.col("n") > 1).drop("n")
    repeated = owners.join(kept, "component").select("node", "kept")
    dropped = lines.join(repeated, "node").filter(~place.eqNullSafe(F.col("kept"))).select("row_key", "line").distinct()
    by_row = dropped.groupBy(F.col("row_key").alias(key)).agg(F.collect_list("line").alias(removed))

    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, gone in zip(batch.column("text"), batch.column(removed).to_pylist(), strict=True):
                text = text.as_py()
                if gone:
                    gone = set(gone)
                    text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
                texts.append(text)
                counts.append(len(gone or ()))
            columns = {name: batch.column(name) for name in names} | {"text": pa.array(texts, pa.string()), removed: pa.array(counts, pa.int32())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    result = docs.withColumn(removed, F.lit(0)).schema
    return keyed.join(by_row, key, "left").select(*names, removed).mapInArrow(cut, result)


def keep_new_lines(docs: DataFrame) -> DataFrame:
    """``docs``, with its own columns, without repeated lines and without the rows of which nothing else is left."""
    removed = unused("removed_lines", docs.columns)
    left = without_repeated_lines(docs, removed)
    return left.filter((F.col(removed) == 0) | F.col("text").rlike(r"\S")).select(docs.columns)


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones of the corpus."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(docs)
