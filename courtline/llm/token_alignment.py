"""Matching the tokens that two tokenizers make of the same texts.

Both tokenizers end a token at certain bytes of a text.  Where both do, the text can be cut into groups that hold whole
tokens of each.  To find these bytes, each end of the tokenizer with fewer of them is searched for in the other's list by
steps of doubling width and then by halving.  A group is a range of ranks in each list.

Neither tokenizer joins a character to a space after it, so a text is aligned stretch by stretch, and a worker aligns
each stretch only once.  Pairs of tokens that end together are counted over all documents.  For that, texts
are kept in blocks as numbers of pairs, and each block gets back the counts of its own pairs.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import sys
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from courtline.llm.tables import written

#: The mark that stands for a space in pieces.
SPACE = "▁"
#: Begins the key of a stretch that does not begin with a space; no text holds this character.
NO_SPACE = "\ud800"
#: How byte-level tokenizers split texts into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Where texts may be cut: after a character that is no white space, before a space or line feed.
CUT = re.compile(r"(?<=\S)(?=[ \n])")
#: Bytes that a worker remembers of stretches before it starts anew.
MEMORY = 48 << 20
#: What remembering a stretch takes beside its texts and links.
STRETCH_BYTES = 140
#: Pairs of tokens that a block of documents holds before the next one begins.
BLOCK_LINKS = 1 << 21


def common_ends(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Where two rising lists hold the same number: its index in each list."""
    if len(a) > len(b):
        return [(i, j) for j, i in common_ends(b, a)]
    found, low = [], 0
    for i, end in enumerate(a):
        step = 1
        while low + step < len(b) and b[low + step] <= end:
            step *= 2
        high = min(low + step, len(b))
        low += step // 2
        while low < high:
            middle = (low + high) // 2
            if b[middle] < end:
                low = middle + 1
            else:
                high = middle
        if low == len(b):
            break
        if b[low] == end:
            found.append((i, low))
            low += 1
            if low == len(b):
                break
    return found


class Stretch(NamedTuple):
    """What a worker remembers of a stretch of text."""

    text: bytes  #: its groups as text
    links: bytes  #: the numbers of its pairs of tokens, as 32-bit integers
    size_a: int
    size_b: int


class Aligner:
    """Aligns texts for one pair of tokenizers; made once for each worker."""

    def __init__(self, definition: str, model: bytes):
        self.a = _byte_level(json.loads(definition))
        self.sizes_a = np.array([len(self.a.decode_single_token_bytes(i)) for i in range(self.a.n_vocab)])
        spec = model_format.ModelProto.FromString(model)
        kinds, rules = model_format.ModelProto.SentencePiece, spec.normalizer_spec
        pieces = [b"." if p.type == kinds.BYTE else p.piece.replace(SPACE, " ").encode() for p in spec.pieces]
        if (spec.trainer_spec.model_type != model_format.TrainerSpec.BPE or not spec.trainer_spec.byte_fallback
                or rules.precompiled_charsmap or not rules.add_dummy_prefix or rules.remove_extra_whitespaces
                or any(re.search(rb"[^ ][ \n]", p) for p in pieces)):
            raise ValueError("the second tokenizer must keep texts as they are and begin pieces at spaces")
        self.sizes_b = np.array(list(map(len, pieces)))
        rules.add_dummy_prefix = False
        self.b = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        #: Ids as text with what follows them: other tokens of the group, or its end.
        self.words = pa.array([f"{i}{end}" for sizes, ends in ((self.sizes_a, ",|"), (self.sizes_b, ",;"))
                               for i in range(len(sizes)) for end in ends], pa.large_string())
        self.known: dict[str, Stretch | None] = {}
        self.held = 0
        self.pairs: dict[int, int] = {}

    @staticmethod
    def stretches(text: str) -> list[str]:
        """The stretches of a space and the text, each without the space it begins with, or with a mark if it has none."""
        if "  " not in text and text[0] != " " and text[-1] != " ":
            return text.split(" ")
        return [part[1:] if part[0] == " " else NO_SPACE + part for part in CUT.split(" " + text)]

    def learn(self, stretches: set[str]) -> None:
        """Align the stretches that the worker has not met, all of them as one long text.

        A text with the mark that stands for spaces in pieces is not given back as it was, so it has no groups.
        """
        new = list(stretches.difference(self.known))
        texts = [part[1:] if part.startswith(NO_SPACE) else " " + part for part in new]
        self.known |= {key: None for key, text in zip(new, texts) if SPACE in text}
        new, texts = [key for key in new if key not in self.known], [text for text in texts if SPACE not in text]
        if not new:
            return
        (ids_a, upto_a), (ids_b, upto_b) = map(_flat, (list(map(self.a.encode_ordinary, texts)), self.b.encode(texts, num_threads=1)))
        ends_a, ends_b = np.cumsum(self.sizes_a[ids_a]), np.cumsum(self.sizes_b[ids_b])
        if (ends_a[upto_a - 1] != ends_b[upto_b - 1]).any():
            raise ValueError("a tokenizer does not give back the bytes of a text")
        last_a, last_b = np.array(common_ends(ends_a.tolist(), ends_b.tolist())).T
        links = self._numbers(ids_a[last_a], ids_b[last_b]).tobytes()
        told, places = self._told(ids_a, ids_b, last_a, last_b)
        self.held += len(told) + len(links) + sum(map(sys.getsizeof, new)) + STRETCH_BYTES * len(new)
        groups = np.searchsorted(last_a, upto_a - 1) + 1
        start = link = a = b = 0
        for key, end, group, to_a, to_b in zip(new, places[upto_a + upto_b].tolist(), groups.tolist(), upto_a.tolist(), upto_b.tolist()):
            self.known[key] = Stretch(told[start:end], links[4 * link : 4 * group], to_a - a, to_b - b)
            start, link, a, b = end, group, to_a, to_b

    def _numbers(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The worker's numbers of pairs of tokens."""
        keys, places = np.unique(a << 32 | b, return_inverse=True)
        return np.array([self.pairs.setdefault(key, len(self.pairs)) for key in keys.tolist()], np.int32)[places]

    def _told(self, ids_a: np.ndarray, ids_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The groups as text, and where each token begins in it: a group's tokens of a, then those of b."""
        order = np.empty(len(ids_a) + len(ids_b), np.int64)
        for ids, last, other, shift in ((ids_a, last_a, np.concatenate([[0], last_b + 1]), 0),
                                        (ids_b, last_b, last_a + 1, 2 * len(self.sizes_a))):
            group = np.searchsorted(last, np.arange(len(ids)))
            closes = np.zeros(len(ids), np.int64)
            closes[last] = 1
            order[np.arange(len(ids)) + other[group]] = 2 * ids + closes + shift
        words = self.words.take(pa.array(order))
        offsets = np.frombuffer(words.buffers()[1], np.int64)[: len(words) + 1]
        return words.buffers()[2].to_pybytes(), offsets

    def forget(self) -> None:
        self.known.clear()
        self.pairs.clear()
        self.held = 0


def _flat(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in one array, and how many there are up to the end of each row."""
    return np.fromiter(chain.from_iterable(rows), np.int64), np.cumsum(list(map(len, rows)))


def _byte_level(definition: dict) -> tiktoken.Encoding:
    """The byte-level tokenizer that a definition file describes, whose ids are in the order of its merges."""
    vocabulary, merges, letters = definition["model"]["vocab"], definition["model"]["merges"], _byte_letters()
    splits = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
    if (definition["normalizer"] is not None or definition["pre_tokenizer"] != splits
            or any(vocabulary[left + right] != 256 + i for i, (left, right) in enumerate(merges))):
        raise ValueError("the first tokenizer must be byte-level, split texts into words and number its merges in turn")
    ranks = {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary.items() if i < 256 + len(merges)}
    return tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones stand for themselves, the others
    for the letters from 256 on, in turn."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in set(plain)]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


_aligners: dict[tuple[str, bytes], Aligner] = {}


def _aligner(definition: str, model: bytes) -> Aligner:
    """The worker's aligner, kept from task to task with what it knows."""
    if (definition, model) not in _aligners:
        _aligners.clear()
        _aligners[definition, model] = Aligner(definition, model)
    return _aligners[definition, model]


_DOCUMENT = pa.struct([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_links", pa.int64()),
                       ("groups", pa.string()), ("groups_sha256", pa.string())])
_BLOCKS = ("block string, documents array<struct<doc_id:bigint,n_a:bigint,n_b:bigint,n_links:bigint,groups:string,"
           "groups_sha256:string>>, links binary, pairs array<struct<a:int,b:int,n:bigint>>")


def _block(name: str, aligner: Aligner, documents: list[dict], links: list[bytes]) -> pa.RecordBatch:
    """One row for a block of documents, whose links are numbered anew by the pairs that it holds."""
    numbers = np.frombuffer(b"".join(links), np.int32)
    counts = np.bincount(numbers, minlength=len(aligner.pairs))
    held = np.flatnonzero(counts)
    own = np.zeros(len(counts), np.int32)
    own[held] = np.arange(len(held))
    ids = np.fromiter(aligner.pairs, np.int64)[held]
    pairs = pa.StructArray.from_arrays([pa.array((ids >> 32).astype(np.int32)), pa.array(ids.astype(np.int32)), pa.array(counts[held].astype(np.int64))], ["a", "b", "n"])
    return pa.RecordBatch.from_arrays(
        [pa.array([name]), pa.array([documents], pa.list_(_DOCUMENT)), pa.array([own[numbers].tobytes()], pa.binary()),
         pa.ListArray.from_arrays(pa.array([0, len(held)], pa.int32()), pairs)], ["block", "documents", "links", "pairs"])


def align_blocks(docs: DataFrame, tokenizer_path: str, model_path: str, told: bool = True) -> DataFrame:
    """Blocks of aligned documents: their facts, the pairs of tokens that end together, and each document's pairs.

    ``told`` keeps the groups of each document as text, as ``a1,a2|b1;a3|b2,b3``; their digest is always there.
    """
    with open(tokenizer_path, encoding="utf-8") as definition, open(model_path, "rb") as model:
        files = docs.sparkSession.sparkContext.broadcast((definition.read(), model.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        documents, links, size, number = [], [], 0, 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                parts = aligner.stretches(text) if (text := text.as_py()) else []
                try:
                    found = [aligner.known[part] for part in parts]
                except KeyError:
                    if documents and aligner.held > MEMORY:
                        yield _block(f"{TaskContext.get().partitionId()}-{number}", aligner, documents, links)
                        documents, links, size, number = [], [], 0, number + 1
                        aligner.forget()
                    aligner.learn(set(parts))
                    found = [aligner.known[part] for part in parts]
                if None in found:
                    found = []
                groups = b"".join([part.text for part in found])[:-1]
                own = b"".join([part.links for part in found])
                documents.append({
                    "doc_id": doc_id, "n_a": sum([part.size_a for part in found]), "n_b": sum([part.size_b for part in found]),
                    "n_links": len(own) // 4, "groups": groups.decode() if told else None,
                    "groups_sha256": hashlib.sha256(groups).hexdigest() if found else ""})
                links.append(own)
                size += len(own) // 4
                if size >= BLOCK_LINKS:
                    yield _block(f"{TaskContext.get().partitionId()}-{number}", aligner, documents, links)
                    documents, links, size, number = [], [], 0, number + 1
        if documents:
            yield _block(f"{TaskContext.get().partitionId()}-{number}", aligner, documents, links)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, _BLOCKS)


def _summed(block: pa.Table, counted: pa.Table) -> pa.Table:
    """Add up the counts of each document's pairs in a block."""
    documents = block["documents"].chunk(0).values
    links = np.frombuffer(block["links"][0].as_buffer(), np.int32)
    sizes = documents.field("n_links").to_numpy()
    ends = np.concatenate([[0], np.cumsum(sizes)])
    order = np.argsort(counted["place"].to_numpy())
    sums = []
    for name in ("best", "count"):
        values = counted[name].to_numpy()[order][links]
        running = np.concatenate([[0], np.cumsum(values)])
        sums.append(running[ends[1:]] - running[ends[:-1]])
    return pa.table(
        [*(documents.field(name) for name in ("doc_id", "n_a", "n_b", "n_links")), *(pa.array(s, pa.int64()) for s in sums),
         documents.field("groups"), documents.field("groups_sha256")],
        ["doc_id", "n_a", "n_b", "n_links", "n_best", "count_sum", "groups", "groups_sha256"])


def align_tokens(docs: DataFrame, tokenizer_path: str, model_path: str, told: bool = True) -> DataFrame:
    """How the tokens of a byte-level tokenizer (a) and of a SentencePiece model (b) match, for every row of ``docs``.

    Columns: doc_id; n_a and n_b, the numbers of tokens; n_links, the number of groups and so of token pairs that end
    together; n_best, how many of these are the most frequent pair of their b token, ties included; count_sum, the sum
    of the pairs' counts over all documents; groups, the groups as text (null unless ``told``), and their digest.  Texts
    that are null, empty, or not given back by one of the tokenizers have no tokens, and '' for a digest.  Rows keep
    their ids, repeated and null ones too; other columns are not read.
    """
    blocks = written(align_blocks(docs, tokenizer_path, model_path, told), "aligned-blocks")
    pairs = blocks.select("block", F.posexplode("pairs").alias("place", "pair")).select("block", "place", "pair.*")
    counts = pairs.groupBy("a", "b").agg(F.sum("n").alias("count"))
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    judged = counts.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).cast("bigint").alias("best"))
    counted = pairs.join(judged, ["a", "b"]).select(F.col("block").alias("of"), "place", "count", "best")
    return blocks.drop("pairs").groupBy("block").cogroup(counted.groupBy("of")).applyInArrow(
        _summed, "doc_id bigint, n_a bigint, n_b bigint, n_links bigint, n_best bigint, count_sum bigint, groups string, groups_sha256 string")


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer match in every document."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"), told=False)
    return aligned.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
