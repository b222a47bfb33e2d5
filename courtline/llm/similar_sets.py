"""Groups of similar sets: MinHash signatures, odd sketches, banding and exact confirmation.

A set is an array of 64-bit hashes.  Its MinHash samples give two things: bands, of which similar sets share at least
one, and an odd sketch, a bitmap of which every sample flips one bit.  The number of bits in which two sketches
differ tells how many samples do, most precisely for very similar sets.

Sets that share a band are compared by their sketches, and those that look similar enough are joined to loose groups.
Only within those are whole sets compared.  Both steps emit a spanning forest, never all pairs of a group, and both
deal large groups to tasks in pairs of blocks, so that each pair of members meets in a task of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.tables import written
from courtline.llm.words import mix
from courtline.operators.components import connected_components

SKETCH_BITS = 256
#: How far sketches may differ beyond what is expected at the wanted similarity, in standard deviations.
SLACK = 4.5

#: Bits of the maps by which :func:`exact_groups` sees that two sets differ too much.
MAP_BITS = 2048
#: Bits of the filter that tells which nodes' rows are worth moving: 4 MB, whatever the size of the corpus.
FILTER_BITS = 1 << 25

Similar = Callable[[np.ndarray, np.ndarray], np.ndarray]


def signatures(sets: np.ndarray, first: np.ndarray, bands: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """(band keys, sketches) of non-empty sets that lie one after another, each from ``first`` to the next one's."""
    short = (sets >> np.uint64(32)).astype(np.uint32)
    seeds = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64)).astype(np.uint32).reshape(-1, 2)
    samples = np.empty((bands * rows, len(first)), dtype=np.uint32)
    for i, (flip, factor) in enumerate(seeds):
        samples[i] = np.minimum.reduceat((short ^ flip) * (factor | np.uint32(1)), first)
    wide = mix(samples.astype(np.uint64) + (np.arange(1, len(samples) + 1, dtype=np.uint64) << np.uint64(32))[:, None])
    keys = mix(wide.reshape(bands, rows, -1).sum(axis=1, dtype=np.uint64)).T
    bits = (wide % np.uint64(SKETCH_BITS)).astype(np.int64) + np.arange(len(first)) * SKETCH_BITS
    odd = np.bincount(bits.ravel(), minlength=len(first) * SKETCH_BITS) & 1
    return keys, np.packbits(odd.astype(np.uint8).reshape(-1, SKETCH_BITS), axis=1)


def most_bits(similarity: float, samples: int) -> float:
    """Bits in which the sketches of sets with this similarity are expected to differ."""
    return SKETCH_BITS / 2 * (1 - math.exp(-4 * samples * (1 - similarity) / SKETCH_BITS))


def bits_limit(similarity: float, samples: int) -> float:
    """Bits in which the sketches of sets with this similarity hardly ever differ.

    Two things vary: how many samples differ, and on how many bits these fall an odd number of times.
    """
    expected = most_bits(similarity, samples)
    by_samples = most_bits(similarity - SLACK * math.sqrt(similarity * (1 - similarity) / samples), samples) - expected
    by_bits = SLACK * math.sqrt(expected * (1 - expected / SKETCH_BITS))
    return expected + math.hypot(by_samples, by_bits)


def forest(cells: np.ndarray, similar: Similar) -> list[tuple[int, int]]:
    """Links that join all similar rows of each cell, no more than are needed.  Rows of a cell stand together.

    Each row is compared with the next of its cell, then with the one after that, and so on, all cells at a time;
    rows that are already joined are not compared again.
    """
    root, links, away, left = np.arange(len(cells)), [], 1, np.arange(len(cells))
    while True:
        left = left[left + away < len(cells)]
        left = left[cells[left] == cells[left + away]]
        if not len(left):
            return links
        apart = left[root[left] != root[left + away]]
        if len(apart):
            parent: dict[int, int] = {}
            for i in apart[similar(apart, apart + away)].tolist():
                a, b = int(root[i]), int(root[i + away])
                while a in parent:
                    a = parent[a]
                while b in parent:
                    b = parent[b]
                if a != b:
                    parent[max(a, b)] = min(a, b)
                    links.append((i, i + away))
            if parent:
                for child in sorted(parent):
                    parent[child] = parent.get(parent[child], parent[child])
                to = np.arange(len(cells))
                to[list(parent)] = list(parent.values())
                root = to[root]
        away += 1


def _links(members: DataFrame, block_rows: int, compare: Callable[[pa.Table], Similar]) -> DataFrame:
    """(a, b) links between similar nodes of each group; ``members`` has group, node, size (of the group) and more."""
    blocks = F.ceil(F.col("size") / block_rows).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    cells = (members.withColumn("other", other).withColumn("own", own)
             .withColumn("cell", F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")))
             .drop("group", "size", "own", "other").repartition("cell").sortWithinPartitions("cell", "node"))

    def linked(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        nodes = table["node"].to_numpy()
        links = np.array(forest(table["cell"].to_numpy(), compare(table)), dtype=np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(nodes[links[:, 0]]), pa.array(nodes[links[:, 1]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows:
                cell = batch.column("cell").to_numpy()
                last = int(np.searchsorted(cell, cell[-1]))  # the last cell may go on in the next batch
                if last or waiting and waiting[-1].column("cell")[-1].as_py() != cell[0]:
                    yield linked(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
                    waiting = []
                waiting.append(batch.slice(last))
        if waiting:
            yield linked(pa.Table.from_batches(waiting))

    return cells.mapInArrow(run, "a bigint, b bigint")


def filter_of(nodes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit set for every node, for :func:`likely_among`."""
    bit = F.col("node").bitwiseAND(F.lit(FILTER_BITS - 1))
    parts = nodes.select(F.shiftright(bit, 6).alias("word"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit.bitwiseAND(F.lit(63)).cast("int")).alias("bits"))
    found = parts.groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    bitmap = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    bitmap[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return bitmap


def likely_among(bitmap: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """True for every node of the bitmap and for few others."""
    bit = nodes & (FILTER_BITS - 1)
    return (bitmap[bit >> 6] >> (bit & 63) & 1).astype(bool)


def _sketches_of(sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, sketch) of sets that may be among ``nodes``, once each."""
    shared = sets.sparkSession.sparkContext.broadcast(filter_of(nodes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(likely_among(shared.value, batch.column("node").to_numpy())))

    likely = sets.select("node", "sketch").mapInArrow(run, "node bigint, sketch binary")
    return likely.groupBy("node").agg(F.any_value("sketch").alias("sketch"))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint64).reshape(len(column), -1)


def loose_groups(sets: DataFrame, similarity: float, samples: int, block_rows: int = 1024) -> DataFrame:
    """(node, group) of the sets that may have a similar one; ``sets`` has node, keys (of bands) and sketch.

    A node may have several rows, which are equal.
    """
    limit = bits_limit(similarity, samples)
    # Most keys belong to one set alone.  They go before anything else is done, as sorting by key is all that this takes.
    same = Window.partitionBy("group")
    keys = sets.select("node", F.explode("keys").alias("group"))
    ends = keys.withColumn("least", F.min("node").over(same)).withColumn("most", F.max("node").over(same))
    shared = ends.filter(F.col("least") < F.col("most")).select("group", "node").dropDuplicates()
    crowded = written(shared.withColumn("size", F.count("*").over(same)), "shared-keys")

    def compare(table: pa.Table) -> Similar:
        sketches = _matrix(table["sketch"])
        return lambda a, b: np.bitwise_count(sketches[a] ^ sketches[b]).sum(axis=1) <= limit

    links = _links(crowded.join(_sketches_of(sets, crowded), "node"), block_rows, compare)
    return connected_components(links).select("node", F.col("component").alias("group"))


def bit_maps(sets: list[np.ndarray]) -> np.ndarray:
    """A row of bits for each set; every element switches one on, which it may share with others.

    Two sets have at least as many elements that are in only one of them as their maps have different bits.
    """
    bits = np.zeros((len(sets), MAP_BITS), dtype=bool)
    for row, elements in zip(bits, sets, strict=True):
        row[elements % np.uint64(MAP_BITS)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def exact_groups(members: DataFrame, percent: int, to_sets: Callable[[list], list[np.ndarray]], block_rows: int = 256) -> DataFrame:
    """(node, component) of nodes that are linked by sets with 100 * shared >= percent * all distinct elements.

    ``members`` has node, group and content, which ``to_sets`` turns into sorted arrays of distinct elements.
    Nodes without a link are not in the result.
    """
    sizes = members.groupBy("group").agg(F.count("*").alias("size"))

    def compare(table: pa.Table) -> Similar:
        sets = to_sets(table["content"].to_pylist())
        counts, maps = np.array([len(s) for s in sets]), bit_maps(sets)

        def similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            # Most pairs of a loose group differ so much that their maps tell; none that is similar is lost by this.
            apart = np.bitwise_count(maps[a] ^ maps[b]).sum(axis=1, dtype=np.int64)
            result = (100 + percent) * apart <= (100 - percent) * (counts[a] + counts[b])
            for i in np.flatnonzero(result):
                merged = np.concatenate([sets[a[i]], sets[b[i]]])
                merged.sort()
                shared = int((merged[1:] == merged[:-1]).sum())
                result[i] = 100 * shared >= percent * (len(merged) - shared)
            return result

        return similar

    return connected_components(_links(members.join(sizes, "group"), block_rows, compare))
