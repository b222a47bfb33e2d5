"""Benchmark passages in training texts, found through an FM-index of each training shard.

A shard is a few megabytes of documents.  Its words become numbers, those of the benchmark's vocabulary, and its
suffixes are sorted once.  Every benchmark window is then looked for by backward search, all windows at
a time, with ranks from a wavelet matrix of the Burrows-Wheeler transform; sampled suffix positions locate the
occurrences, which are merged into spans.  A window can lie only in an unbroken run of benchmark words that is long
enough for it, so only such runs are indexed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.tables import unused
from courtline.llm import words

WINDOW = 13
SAMPLE = 8
SHARD_BYTES = 1 << 21
#: Characters of benchmark text that are sent to the executors at once; more take more passes.
BLOCK_CHARS = 32_000_000
OVERLAP = ("struct<n_words:int,n_hit:int,spans:array<struct<start:int,end:int>>,items:array<string>>")


class Phrases(NamedTuple):
    """The windows of a block of benchmark items."""

    vocabulary: np.ndarray  #: hashes of all words, sorted; the number of a word is its place here plus one
    shortest: np.ndarray  #: for each word the length of the shortest window that has it
    windows: np.ndarray  #: word numbers, one row for each window, zeros before windows that are shorter
    items: np.ndarray  #: for each window the place of its item in ``names``
    names: list[str | None]


def phrases(items: list[tuple[str | None, str | None]], size: int = WINDOW) -> Phrases:
    """The windows of (item_id, text) rows: ``size`` consecutive words, or all words of an item with fewer."""
    rows: list[np.ndarray] = []
    owners: list[int] = []
    names: list[str | None] = []
    texts = pa.array([text for _, text in items], pa.string())
    for low, data, offsets in words.slices(texts):
        found = words.words(data, offsets, words.ALPHANUMERIC)
        for i in range(len(offsets) - 1):
            own = found.hashes[found.first[i] : found.first[i + 1]]
            if len(own):
                cut = np.lib.stride_tricks.sliding_window_view(own, min(size, len(own)))
                rows += list(cut)
                owners += [len(names)] * len(cut)
                names.append(items[low + i][0])
    vocabulary = np.unique(np.concatenate(rows)) if rows else np.zeros(0, np.uint64)
    windows = np.zeros((len(rows), size), dtype=np.int64)
    shortest = np.full(len(vocabulary), size, dtype=np.int64)
    for window, row in zip(windows, rows, strict=True):
        window[size - len(row) :] = places = np.searchsorted(vocabulary, row) + 1
        if len(row) < size:
            shortest[places - 1] = np.minimum(shortest[places - 1], len(row))
    return Phrases(vocabulary, shortest, windows, np.array(owners, dtype=np.int64), names)


class WordIndex:
    """An FM-index of runs of word numbers.  A zero ends each run; no search or walk goes across it."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        gaps = symbols == 0
        # Every gap is a symbol of its own for sorting, so that comparing two suffixes ends at a gap.
        rank = np.where(gaps, np.cumsum(gaps) - 1, symbols + gaps.sum())
        rank, step = np.unique(rank, return_inverse=True)[1].astype(np.int64), 1
        while n and rank.max() < n - 1:
            after = np.full(n, -1, dtype=np.int64)
            after[: n - step] = rank[step:]
            rank = np.unique(rank * (n + 1) + after + 1, return_inverse=True)[1].astype(np.int64)
            step *= 2
        suffixes = np.empty(n, dtype=np.int64)
        suffixes[rank] = np.arange(n)
        last = symbols[suffixes - 1] if n else symbols
        top = int(symbols.max(initial=0))
        self.size, self.before = n, np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=top + 1))])
        self.last, self.levels = last, []
        for bit in reversed(range(max(1, top.bit_length()))):
            ones = (last >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), n - int(ones.sum())))
            last = np.concatenate([last[~ones], last[ones]])
        starts = np.zeros(n, dtype=bool)
        starts[1:] = gaps[:-1]
        starts[:1] = True
        kept = (suffixes % SAMPLE == 0) | starts[suffixes] | gaps[suffixes]
        self.sampled, self.samples, self.kept = np.cumsum(kept) - 1, suffixes[kept], kept

    def _walk(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            to_one = ones[at]
            at = np.where(symbols >> bit & 1, zeros + to_one, at - to_one)
        return at

    def step(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the suffixes that put ``symbols`` before those from ``at`` on begin."""
        return self.before[symbols] + self._walk(symbols, at) - self._walk(symbols, np.zeros_like(at))

    def find(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, position) of every occurrence of every window."""
        known = windows.max(axis=1, initial=0) < len(self.before) - 1
        rows = np.flatnonzero(known)
        low, high = np.zeros(len(rows), np.int64), np.full(len(rows), self.size, np.int64)
        for column in reversed(range(windows.shape[1])):
            symbols = windows[rows, column]
            real = symbols > 0
            low = np.where(real, self.step(symbols, low), low)
            high = np.where(real, self.step(symbols, high), high)
            some = low < high
            rows, low, high = rows[some], low[some], high[some]
        counts = high - low
        which = np.repeat(rows, counts)
        at = np.repeat(low - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(len(which)) if len(which) else which
        steps = np.zeros(len(at), dtype=np.int64)
        while (open_ := np.flatnonzero(~self.kept[at])).size:
            at[open_] = self.step(self.last[at[open_]], at[open_])
            steps[open_] += 1
        return which, self.samples[self.sampled[at]] + steps


def _candidate_runs(numbers: np.ndarray, first: np.ndarray, shortest: np.ndarray) -> np.ndarray:
    """Positions of words in runs that are long enough for a window with one of their words, -1 after each run."""
    breaks = np.zeros(len(numbers) + 1, dtype=bool)
    breaks[first] = True
    inside = numbers > 0
    begins = inside & (breaks[:-1] | np.concatenate([[True], ~inside[:-1]]))
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.int64)
    places = np.flatnonzero(inside)
    run = np.cumsum(begins)[places] - 1
    lengths = np.bincount(run)
    need = np.minimum.reduceat(shortest[numbers[places] - 1], np.concatenate([[0], np.cumsum(lengths)[:-1]]))
    good = lengths >= need
    places, run = places[good[run]], run[good[run]]
    cuts = np.flatnonzero(np.diff(run, append=-1)) + 1
    return np.insert(places, cuts, -1)


def overlaps(texts: pa.Array, known: Phrases, earlier: list[dict] | None = None) -> list[dict]:
    """The overlap of each text with the benchmark; ``earlier`` has what other blocks of items have found."""
    out = []
    for low, data, offsets in words.slices(texts, SHARD_BYTES):
        found = words.words(data, offsets, words.ALPHANUMERIC)
        first = found.first
        hit = np.zeros(len(found.hashes) + 1, dtype=np.int64)
        listed: dict[int, set[str]] = {}
        if len(known.vocabulary) and len(found.hashes):
            places = np.minimum(np.searchsorted(known.vocabulary, found.hashes), len(known.vocabulary) - 1)
            numbers = np.where(known.vocabulary[places] == found.hashes, places + 1, 0)
            runs = _candidate_runs(numbers, first, known.shortest)
            if len(runs):
                which, at = WordIndex(np.where(runs < 0, 0, numbers[runs])).find(known.windows)
                at = runs[at]
                np.add.at(hit, at, 1)
                np.add.at(hit, at + (known.windows[which] > 0).sum(axis=1), -1)
                doc = np.searchsorted(first, at, side="right") - 1
                for d, item in np.unique(np.stack([doc, known.items[which]], axis=1), axis=0).tolist():
                    if known.names[item] is not None:
                        listed.setdefault(d, set()).add(known.names[item])
        hit = np.cumsum(hit[:-1]) > 0
        for i in range(len(offsets) - 1):
            own, begin, end = hit[first[i] : first[i + 1]], found.starts[first[i] : first[i + 1]] - offsets[i], found.ends[first[i] : first[i + 1]] - offsets[i]
            items = listed.get(i, set())
            for span in earlier[low + i]["spans"] if earlier else []:
                own = own | (begin >= span["start"]) & (end <= span["end"])
            edges = np.flatnonzero(np.diff(np.concatenate([[0], own, [0]])))
            out.append({"n_words": len(own), "n_hit": int(own.sum()),
                        "spans": [{"start": int(begin[a]), "end": int(end[b - 1])} for a, b in zip(edges[::2], edges[1::2], strict=True)],
                        "items": sorted(items | set(earlier[low + i]["items"] if earlier else []))})
    return out


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, column: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and a struct ``column`` that tells what each text shares with ``benchmark``.

    The struct has n_words, n_hit (words inside an occurrence of a window), spans (merged, as UTF-8 bytes of the
    text) and items (ids of the items found, as text and in that order).  A null or empty text has no words.  An
    item without words has no window; one without an id counts for hits but is not listed; repeated items count once.
    The benchmark is taken in blocks of a bounded size, one pass each over a shard's texts.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / BLOCK_CHARS))
    found = docs
    for number in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        known = docs.sparkSession.sparkContext.broadcast(phrases([tuple(row) for row in own]))
        columns = keep if number == blocks - 1 else docs.columns

        def run(batches: Iterator[pa.RecordBatch], known=known, columns=columns, later=number > 0) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                earlier = batch.column(column).to_pylist() if later else None
                result = pa.array(overlaps(batch.column("text"), known.value, earlier), _TYPE)
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), result], [*columns, column])

        found = found.mapInArrow(run, docs.select(columns).withColumn(column, F.lit(None).cast(OVERLAP)).schema)
    return found


_TYPE = pa.struct([("n_words", pa.int32()), ("n_hit", pa.int32()),
                   ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("items", pa.list_(pa.string()))])


def is_contaminated(overlap: Column) -> Column:
    """Whether at least a twentieth of the words, and one at least, lie in benchmark windows."""
    return (overlap["n_hit"] > 0) & (20 * overlap["n_hit"].cast("bigint") >= overlap["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that are not contaminated; a null text is not."""
    column = unused("overlap", docs.columns)
    return benchmark_overlap(docs, benchmark, column, docs.columns).filter(~is_contaminated(F.col(column))).drop(column)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark, and a digest of the items concerned."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = benchmark_overlap(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), "overlap", ["doc_id"])
    o = F.col("overlap")
    return found.select(
        "doc_id", o["n_words"].cast("bigint").alias("n_words"), o["n_hit"].cast("bigint").alias("n_hit"),
        F.size(o["items"]).cast("bigint").alias("n_items"), F.sha2(F.array_join(o["items"], ","), 256).alias("items_sha256"),
        is_contaminated(o).alias("contaminated"))
