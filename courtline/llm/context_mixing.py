"""How probable texts are under a model that mixes the predictions of several contexts, bit by bit.

The model predicts each bit of the next byte from several contexts: the last two, three and five bytes, and the word so
far.  Each context has the counts of the bytes that follow it in the training texts, and so of ones and zeros for each
bit after those already known.  The log odds of these counts are added up with weights, one set for each place of a bit
in its byte.  The weights start from a common value and follow each text as it goes on, by the gradient of the coding cost.

The counts grow with the training texts and are never in one place.  Texts are dealt to blocks; each block asks for the
odds of the pairs of a context and its next byte that occur in it, and tells how often they do.  The pairs are dealt by
their context to tasks that add up the counts of all blocks and answer each with its odds.

Beside the model stands a unigram baseline with add-one smoothing over the words of the training texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import words
from courtline.llm.tables import written

#: Bytes that the longest context reaches back.
REACH = 5
CONTEXTS = 4
#: Log odds are kept in so many parts of one, as whole numbers of one byte.
PARTS = 8
RATE = 0.004 / PARTS**2
#: Bytes of the texts that are scored side by side.
BLOCK_BYTES = 6 << 20
#: Blocks whose pairs, as many as they have together, are counted in one task at a time.
BLOCKS_A_SHARE = 4
#: Words counted in a task before the counts are passed on.
COUNTED = 1 << 22
#: At most so many words can make up one in as many of all tokens; they are sent to all executors.
COMMON = 1 << 22
END = int(words.mix(np.array([0x656E64], dtype=np.uint64)).view(np.int64)[0])
_KIND = 61  # the bits of a pair from here on tell the kind of its context


def _stream(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with zero bytes after each, as many as the longest context reaches back, and where each begins."""
    return np.insert(data, np.repeat(offsets[1:], REACH), 0), offsets[:-1] + REACH * np.arange(len(offsets) - 1)


def _pairs(stream: np.ndarray) -> Iterator[np.ndarray]:
    """For each kind of context, the pairs of context and next byte at all places; the byte is in the lowest bits."""
    back = np.concatenate([np.zeros(REACH, np.uint8), stream])
    for kind, reach in enumerate((2, 3, 5)):
        pair = np.full(len(stream), kind << _KIND - 8 * reach - 8, dtype=np.uint64)
        for i in range(reach, -1, -1):
            pair <<= np.uint64(8)
            pair |= back[REACH - i : len(back) - i]
        yield pair
    pair = _words_so_far(stream)
    pair >>= np.uint64(72 - _KIND)
    pair <<= np.uint64(8)
    pair |= np.uint64(3 << _KIND)
    pair |= stream
    yield pair


def _words_so_far(stream: np.ndarray) -> np.ndarray:
    """For each byte the hash of its word up to there, made in pieces that end between words to save memory."""
    outside = np.concatenate([[True], ~(words.NOT_SPACE[stream[:-1]] & (stream[:-1] != 0))])
    hashes, low = np.empty(len(stream), dtype=np.uint64), 0
    while low < len(stream):
        rest = outside[low + words.SLICE_BYTES :]
        high = low + words.SLICE_BYTES + int(rest.argmax()) if rest.any() else len(stream)
        at = np.arange(high - low)
        begin = np.maximum.accumulate(np.where(outside[low:high], at, 0))
        hashes[low:high] = words.hash_runs(*words.running_sums(stream[low:high]), begin, at)
        low = high
    return hashes


def pairs_at(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(pairs of the texts and their ends in ascending order, for each place and kind of context where its pair is in them)."""
    lengths = np.column_stack([np.diff(offsets) + 1, np.full(len(offsets) - 1, REACH - 1)])
    inside = np.repeat(np.tile([True, False], len(lengths)), lengths.ravel())
    pairs, total = [], 0
    known = np.empty((int(lengths[:, 0].sum()), CONTEXTS), dtype=np.int32)
    for kind, own in enumerate(_pairs(_stream(data, offsets)[0])):
        # Hashing all places and sorting the few distinct pairs takes a fraction of the time of sorting all places.
        found = pa.array(own[inside]).dictionary_encode()
        distinct = found.dictionary.to_numpy()
        order = np.argsort(distinct)
        rank = np.empty(len(order), dtype=np.int32)
        rank[order] = np.arange(total, total + len(order), dtype=np.int32)
        known[:, kind] = rank[found.indices.to_numpy()]
        pairs.append(distinct[order])
        total += len(order)
    return np.concatenate(pairs), known


def distinct_pairs(data: np.ndarray, offsets: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(pairs of the texts and their ends in ascending order, how often each occurs in the ``learned`` texts)."""
    pairs, known = pairs_at(data, offsets)
    counted = known[np.repeat(learned, np.diff(offsets) + 1)]
    return pairs, np.bincount(counted.ravel(), minlength=len(pairs)).astype(np.uint32)


def odds_against(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each pair the log odds against each bit of its byte, the lowest bit first, as eight bytes in one number.

    ``pairs`` are distinct, in ascending order, and hold all that are known of their contexts.
    """
    sums = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    odds = np.empty((len(pairs), 8), dtype=np.int8)
    after = None
    for bit in range(8, -1, -1):
        known = pairs >> np.uint64(bit)
        ends = np.append(np.flatnonzero(known[1:] != known[:-1]) + 1, len(pairs))
        same = np.repeat(np.diff(sums[ends], prepend=0), np.diff(ends, prepend=0))
        if after is not None:
            odds[:, bit] = np.clip(np.rint(PARTS * np.log((after - same + 0.4) / (same + 0.4))), -127, 127)
        after = same
    return odds.view(np.int64).ravel()


def _shares(pairs: np.ndarray, shares: int) -> tuple[np.ndarray, np.ndarray]:
    """(order of the pairs by the share that their context belongs to, where each share begins and the last ends)."""
    share = words.mix(pairs >> np.uint64(8)) % np.uint64(shares)
    order = np.argsort(share, kind="stable")
    return order, np.searchsorted(share[order], np.arange(shares + 1, dtype=np.uint64))


def _whole(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of all texts of a block."""
    return next(words.slices(pa.concat_arrays(table["text"].chunks), 1 << 62))[1:]


def in_blocks(texts: DataFrame) -> tuple[DataFrame, int]:
    """``texts`` with the number of a block for each, and how many blocks there are.

    Those of a block are of similar length, so that they can be scored side by side to their ends.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    level = F.floor(2 * F.log2(size + 64)).cast("int")
    first, total = {}, 0
    for found, n in texts.groupBy(level.alias("level")).agg(F.sum(size)).orderBy("level").collect():
        first[found] = (total, n // BLOCK_BYTES + 1)
        total += first[found][1]
    block = F.lit(0)
    for found, (begin, blocks) in first.items():
        block = F.when(level == found, begin + F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))).otherwise(block)
    return texts.withColumn("block", block.cast("int")), total


def learn(texts: DataFrame, blocks: int) -> DataFrame:
    """(block, share, odds) of the pairs in each block of ``texts``, from all those that are ``learned``."""
    shares = -(-blocks // BLOCKS_A_SHARE)

    def ask(table: pa.Table) -> pa.Table:
        pairs, counts = distinct_pairs(*_whole(table), table["learned"].to_numpy())
        order, ends = _shares(pairs, shares)
        pack, rows = zstandard.ZstdCompressor(level=1), []
        for share in np.flatnonzero(np.diff(ends)).tolist():
            own = order[ends[share] : ends[share + 1]]
            steps = np.diff(pairs[own], prepend=np.uint64(0))
            rows.append((share, pack.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes()), pack.compress(counts[own].tobytes())))
        share, packed, n = zip(*rows, strict=True)
        return pa.table({"block": pa.array([table["block"][0].as_py()] * len(rows), pa.int32()), "share": pa.array(share, pa.int32()),
                         "pairs": pa.array(packed, pa.binary()), "counts": pa.array(n, pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        unpack, pack = zstandard.ZstdDecompressor(), zstandard.ZstdCompressor(level=1)
        asked = [np.cumsum(np.frombuffer(unpack.decompress(p), np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)
                 for p in table["pairs"].to_pylist()]
        counts = np.concatenate([np.frombuffer(unpack.decompress(n), np.uint32) for n in table["counts"].to_pylist()])
        every = np.concatenate(asked)
        order = np.argsort(every)
        every = every[order]
        first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
        pairs = every[first]
        odds = odds_against(pairs, np.add.reduceat(counts[order].astype(np.int64), first))
        packed = [pack.compress(odds[np.searchsorted(pairs, own)].tobytes()) for own in asked]
        return pa.table({"block": table["block"], "share": table["share"], "odds": pa.array(packed, pa.binary())})

    asked = texts.select("block", "learned", "text").groupBy("block").applyInArrow(ask, "block int, share int, pairs binary, counts binary")
    return asked.groupBy("share").applyInArrow(answer, "block int, share int, odds binary")


def _answers(pairs: np.ndarray, table: pa.Table) -> np.ndarray:
    """The odds that a block was answered, in the order of its pairs."""
    odds, unpack = np.empty(len(pairs), dtype=np.int64), zstandard.ZstdDecompressor()
    packed = dict(zip(table["share"].to_pylist(), table["odds"].to_pylist(), strict=True))
    order = _shares(pairs, table["shares"][0].as_py())[0]
    odds[order] = np.frombuffer(b"".join(unpack.decompress(packed[share]) for share in sorted(packed)), np.int64)
    return odds


def costs(
    data: np.ndarray, offsets: np.ndarray, pairs: np.ndarray, odds: np.ndarray, start: np.ndarray, known: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """(nats that each text costs, with its end; sum of the weights at the ends of texts, each times its bytes).

    ``start`` has the first weights, for each place of a bit and each context; ``known`` tells where the texts' pairs
    are in ``pairs``, if that has been looked up.  All texts go on side by side, the longest first, so that those that
    have ended are left out at no cost.  The bits of a byte have weights of their own, so they are mixed together.
    """
    if known is None:
        own, known = pairs_at(data, offsets)
        known = np.searchsorted(pairs, own)[known]
    sizes = np.diff(offsets) + 1
    order = np.argsort(-sizes, kind="stable")
    at, length = (np.cumsum(sizes) - sizes)[order], sizes[order]
    short = -length
    weights = np.repeat(start.T[:, None, :].astype(np.float32), len(at), axis=1).reshape(CONTEXTS, -1)
    cost = np.zeros(len(at))
    for step in range(int(length.max(initial=0))):
        n = int(np.searchsorted(short, -step, side="left"))
        own = odds.take(known.take(at[:n] + step, axis=0).T).view(np.int8).astype(np.float32)
        weight = weights[:, : 8 * n]
        wrong = np.einsum("ij,ij->j", weight, own)
        np.exp(np.minimum(wrong, np.float32(20), out=wrong), out=wrong)
        factor = wrong + np.float32(1)
        # The cost is the logarithm of all factors; four of them at most stay within single precision.
        for first in (7, 3):
            cost[:n] += np.log(factor[first::8] * factor[first - 1 :: 8] * factor[first - 2 :: 8] * factor[first - 3 :: 8])
        wrong /= factor
        wrong *= np.float32(-RATE)
        own *= wrong
        weight += own
    nats = np.empty(len(sizes))
    nats[order] = cost
    return nats, np.tensordot(weights.reshape(CONTEXTS, -1, 8), length.astype(np.float64), axes=(1, 0)).T


def first_weights(texts: DataFrame, answers: DataFrame) -> np.ndarray:
    """The weights with which every text starts: the mean of those reached over all ``learned`` texts, by their bytes."""
    start = np.full((8, CONTEXTS), 0.3 / PARTS, dtype=np.float32)

    def reach(table: pa.Table, answered: pa.Table) -> pa.Table:
        learned = table.filter(table["learned"])
        total = np.zeros(8 * CONTEXTS + 1)
        if len(learned):
            _, offsets = whole = _whole(table)
            pairs, known = pairs_at(*whole)
            known = known[np.repeat(table["learned"].to_numpy(), np.diff(offsets) + 1)]
            data, offsets = _whole(learned)
            total[:-1] = costs(data, offsets, pairs, _answers(pairs, answered), start, known)[1].ravel()
            total[-1] = len(data) + len(learned)
        return pa.table({"place": pa.array(np.arange(len(total), dtype=np.int32)), "total": total})

    reached = texts.select("block", "learned", "text").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(reach, "place int, total double")
    total = np.array([row[1] for row in reached.groupBy("place").agg(F.sum("total")).orderBy("place").collect()])
    return (total[:-1] / total[-1]).reshape(start.shape).astype(np.float32) if len(total) and total[-1] else start


def word_counts(training: DataFrame) -> DataFrame:
    """(word, n) for each distinct word of ``training``, known by its hash, and for the end of a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            word, n = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

        for batch in batches:
            waiting.append(np.full(batch.num_rows, END).view(np.uint64))
            for _, data, offsets in words.slices(batch.column("text")):
                waiting.append(words.words(data, offsets, words.NOT_SPACE).hashes)
                if sum(map(len, waiting)) > COUNTED:
                    yield counted()
                    waiting = []
        if waiting:
            yield counted()

    return training.select("text").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, is_training: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte) for every row of ``docs``, from its whole text.

    Both scores are log10 of the text's probability with its end, which counts as a byte in bits_per_byte; only rows with ``is_training`` are learned from.
    Tokens are words parted by white space, lower-cased (A-Z), and one end; n_known of them occur in training.
    A null text is as an empty one.  Without training rows every token has baseline probability 1.  Rows keep their
    ids, repeated and null ones too.
    """
    spark = docs.sparkSession
    training = docs.filter(is_training)
    counts = written(word_counts(training), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = counts.filter(F.col("n") * COMMON >= total).toPandas().sort_values("word")
    # Row numbers are made once, where texts are scored, and read from the written table from then on.
    texts, blocks = in_blocks(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.coalesce(is_training, F.lit(False)).alias("learned")))
    answers = written(learn(texts, blocks), "context-odds").withColumn("shares", F.lit(-(-blocks // BLOCKS_A_SHARE)))
    shared = spark.sparkContext.broadcast((common["word"].to_numpy(np.int64), common["n"].to_numpy(np.float64), first_weights(texts, answers)))

    def run(table: pa.Table, answered: pa.Table) -> pa.Table:
        known, n, start = shared.value
        data, offsets = _whole(table)
        found = [words.words(*part[1:], words.NOT_SPACE) for chunk in table["text"].chunks for part in words.slices(chunk)]
        texts, sizes = len(offsets) - 1, np.concatenate([np.diff(part.first) for part in found])
        token = np.insert(np.concatenate([part.hashes for part in found]).view(np.int64), np.cumsum(sizes), END)
        owner = np.repeat(np.arange(texts), sizes + 1)
        place = np.minimum(np.searchsorted(known, token), max(len(known) - 1, 0))
        seen = known[place] == token if len(known) else np.zeros(len(token), dtype=bool)
        logs = np.log10(n[place[seen]] + 1)
        rare = token[~seen]
        ends = np.concatenate([[0], np.cumsum(np.bincount(owner[~seen], minlength=texts))]).astype(np.int32)
        pairs, places = pairs_at(data, offsets)
        cost = costs(data, offsets, pairs, _answers(pairs, answered), start, places)[0]
        return pa.table({
            "doc_id": table["doc_id"], "n_tokens": sizes + 1, "n_common": np.bincount(owner[seen], minlength=texts),
            "common_logs": np.bincount(owner[seen], logs, minlength=texts).astype(np.float64), "score": -cost / math.log(10),
            "bits_per_byte": cost / math.log(2) / (np.diff(offsets) + 1),
            "rare": pa.ListArray.from_arrays(pa.array(ends), pa.array(rare))})

    scored = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        run, "doc_id bigint, n_tokens bigint, n_common bigint, common_logs double, score double, bits_per_byte double, rare array<bigint>")
    scored = written(scored.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row").agg(
        F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    nothing = F.lit(0)
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", nothing)).alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("common_logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"), "score", "bits_per_byte")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of every document under a model of the corpus without a seventh of its documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    aside = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = score_texts(docs, ~aside)
    return scored.select("doc_id", aside.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
