"""Exact search for the vectors with the highest inner products.

Vectors are dealt to shards of a bounded size, and each shard becomes a ball tree.  A node's centre and radius
bound the inner product that any of its vectors can have with a query, so a search opens the nodes in the
order of their bounds and stops when no bound beats the kth best score so far.  Blocks of queries first
search one shard each; the scores found there are the floor from which all other shards are searched.
"""

from __future__ import annotations

import heapq
import math
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.tables import written

LEAF = 128
#: Below this, sums of products of whole numbers are exact in double precision.
EXACT = 2.0**53


class BallTree:
    """The vectors of one shard, in nodes that halve them along their widest direction."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order, nodes, todo = np.arange(len(ids)), [], [(0, len(ids), -1)]
        points = vectors.astype(np.float64)
        while todo:
            low, high, parent = todo.pop()
            own = points[order[low:high]]
            centre = own.mean(axis=0)
            if parent >= 0:
                nodes[parent][5].append(len(nodes))
            nodes.append((centre, math.sqrt(((own - centre) ** 2).sum(axis=1).max()), low, high,
                          int(ids[order[low:high]].min()), []))
            if high - low > LEAF:
                away = own[((own - centre) ** 2).sum(axis=1).argmax()] - centre
                side = np.argsort(own @ away, kind="stable")
                order[low:high] = order[low:high][side]
                middle = (low + high) // 2
                todo += [(low, middle, len(nodes) - 1), (middle, high, len(nodes) - 1)]
        self.ids, self.vectors = ids[order], vectors[order]
        self.centres = np.array([n[0] for n in nodes])
        self.radii = np.array([n[1] for n in nodes])
        self.spans = [(n[2], n[3]) for n in nodes]
        self.least_ids = [n[4] for n in nodes]
        self.children = [n[5] for n in nodes]
        self.largest = float(np.abs(points).max(initial=0))

    def search(self, own_ids: np.ndarray, queries: np.ndarray, k: int, floors: np.ndarray) -> list[list[tuple[int, int]]]:
        """For each query its best (score, id), at most ``k``, of those that reach its floor, best first.

        Vectors with the query's own id are left out.  Equal scores go to the smaller id.
        """
        plain = queries.astype(np.float64)
        exact = self.largest * np.abs(plain).max(initial=0) * max(1, plain.shape[1]) < EXACT
        points, plain_or_whole = (self.vectors.astype(np.float64), plain) if exact else (self.vectors, queries)
        lengths = np.sqrt((plain**2).sum(axis=1))
        bounds = plain @ self.centres.T + lengths[:, None] * self.radii
        bounds += 1e-9 * (np.abs(bounds) + lengths[:, None] * np.abs(self.centres).sum(axis=1)) + 1e-3
        return [self._best(int(own), plain_or_whole[i], points, k, floors[i], bounds[i])
                for i, own in enumerate(own_ids)]

    def _best(self, own: int, query: np.ndarray, points: np.ndarray, k: int, floor: float, bounds: np.ndarray) -> list[tuple[int, int]]:
        best: list[tuple[int, int]] = []  # (score, -id), the worst first
        open_nodes = [(-bounds[0], 0)]
        while open_nodes:
            bound, node = heapq.heappop(open_nodes)
            if -bound < floor:
                break
            if len(best) == k and (-bound < best[0][0] or math.floor(-bound) == best[0][0] and self.least_ids[node] > -best[0][1]):
                continue
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(open_nodes, (-bounds[child], child))
                continue
            low, high = self.spans[node]
            scores = points[low:high] @ query
            least = max(floor, best[0][0]) if len(best) == k else floor
            for i in np.flatnonzero((scores >= least) & (self.ids[low:high] != own)):
                found = int(scores[i]), -int(self.ids[low + i])
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
        return [(score, -minus) for score, minus in sorted(best, reverse=True)]


def _search(k: int):
    """Search one block of queries in one shard: rows of (tree, queries, floors) to the block's best in that shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            ids, vectors = pickle.loads(row["queries"])
            floors = np.frombuffer(row["floors"], np.float64) if row["floors"] else np.full(len(ids), -np.inf)
            best = pickle.loads(row["tree"]).search(ids, vectors, k, floors)
            reached = np.array([b[-1][0] if len(b) == k else -np.inf for b in best], np.float64)
            yield pa.RecordBatch.from_pydict({
                "size": pa.array([row["size"]], pa.int32()), "block": pa.array([row["block"]], pa.int32()),
                "floors": pa.array([np.maximum(floors, reached).tobytes()], pa.binary()),
                "found": pa.array([[{"query": i, "query_id": int(ids[i]), "vec_id": v, "score": s}
                                    for i, b in enumerate(best) for s, v in b]], _FOUND)})

    return run


_FOUND = pa.list_(pa.struct([("query", pa.int32()), ("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]))
_RESULT = "size int, block int, floors binary, found array<struct<query:int,query_id:bigint,vec_id:bigint,score:bigint>>"


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, shard_rows: int = 8192, query_rows: int = 512) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of each query with all other vectors.

    ``vectors`` has vec_id and vector (array of bigint); products must fit 64 bits.  Rows without an id, a vector
    or one of its components take no part, and vectors of another length are no candidates for a query.  Rows that
    share an id are candidates each, but not for a query of that id; equal query rows are searched once.  Equal
    scores go to the smaller id.  Fewer candidates than ``k`` give as many rows.
    """
    usable = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "vector", is_query.alias("asks")).filter(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    ).withColumn("size", F.size("vector"))
    counts = usable.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(1, math.ceil(counts[0] / shard_rows)), max(1, math.ceil(counts[1] / query_rows))

    def dealt(rows: DataFrame, name: str, parts: int, made: str, make) -> DataFrame:
        def pack(part: pd.DataFrame) -> pd.DataFrame:
            packed = make(part["vec_id"].to_numpy(), np.array(part["vector"].tolist(), np.int64).reshape(len(part), -1))
            return pd.DataFrame({"size": part["size"].iloc[:1], name: part[name].iloc[:1], made: [pickle.dumps(packed)]})

        return rows.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).groupBy("size", name).applyInPandas(
            pack, f"size int, {name} int, {made} binary")

    trees = written(dealt(usable.drop("asks"), "shard", shards, "tree", BallTree), "ball-trees")
    asked = usable.filter("asks").drop("asks").distinct()
    queries = written(dealt(asked, "block", blocks, "queries", lambda ids, rows: (ids, rows)), "query-blocks")
    home = F.pmod(F.col("block"), F.lit(shards)).cast("int")
    first = written(queries.withColumn("shard", home).join(trees, ["size", "shard"]).withColumn("floors", F.lit(None).cast("binary"))
                    .select("size", "block", "queries", "tree", "floors").mapInArrow(_search(k), _RESULT), "first-search")
    floors = first.select("size", "block", "floors")
    rest = (queries.join(floors, ["size", "block"], "left")
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).filter(F.col("shard") != home)
            .join(trees, ["size", "shard"]).select("size", "block", "queries", "tree", "floors")
            .mapInArrow(_search(k), _RESULT))
    found = first.unionByName(rest).select("size", "block", F.inline("found"))
    order = Window.partitionBy("query_id", "size", "block", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest rows by inner product for every hundredth embedding, over components in 1024ths."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    x = F.transform("embedding", lambda x: x.cast("double"))
    finite = ~F.exists(x, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = rows.filter(finite).select("vec_id", F.transform(x, lambda x: F.floor(x * 1024)).alias("vector"))
    return top_inner_products(vectors, F.col("vec_id") % 100 == 0)
