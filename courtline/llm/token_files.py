"""Token ids of a corpus in flat binary files that training jobs can map into memory.

A written corpus is a folder of parts in the order of the document ids.  Each part is three files:

* ``NAME.ids``: the ids of all its documents one after another, unsigned 16-bit integers when the
  vocabulary fits them, else 32-bit;
* ``NAME.offsets``: unsigned 64-bit integers, one more than documents: where each document starts in the part;
* ``NAME.documents``: the documents' own ids, signed 64-bit integers, the smallest standing for null.

``parts`` is a Parquet table with a row for each part: its name, position, size, and base, the number of ids in
all parts before it, which is the running sum of the sizes.  All numbers are little-endian.
"""

from __future__ import annotations

import os
import string
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtline.session import work_dir

NO_ID = np.iinfo(np.int64).min
#: Words remembered in a worker before it starts anew; about 200 bytes each.
MEMORY = 500_000


class WordTokenizer:
    """Encodes whole texts word by word, remembering the words it has met.

    This needs a tokenizer that drops white space, so that the ids of a text are those of its words in turn.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        if self.ids("a b") != self.ids("a") + self.ids("b") or self.ids(" \n "):
            raise ValueError("the tokenizer must drop white space")
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        #: Marks after a word that the tokenizer parts from it.  An apostrophe may belong to the word.
        self.marks = string.punctuation.replace("'", "") if self.ids("a.") == self.ids("a") + self.ids(".") else ""
        suffix = self.tokenizer.model.end_of_word_suffix
        vocabulary = self.tokenizer.get_vocab()
        #: Which ids end a word.
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode_letters(self, words: list[str], at_once: int = 1000) -> Iterator[bytes]:
        """The ids of each word, which consists of letters, as bytes of ``kind``.

        One call for many words takes less than half the time of a call for each.  Every word has one end or more, so
        when there are as many ends as words, they tell the words apart.
        """
        for low in range(0, len(words), at_once):
            some = words[low : low + at_once]
            ids = np.array(self.ids(" ".join(some)), dtype=self.kind)
            ends = np.flatnonzero(self.ends[ids]) + 1
            if len(ends) == len(some) and ends[-1] == len(ids):
                data, places = ids.tobytes(), [0, *(ends * self.kind.itemsize).tolist()]
                yield from (data[begin:end] for begin, end in zip(places[:-1], places[1:], strict=True))
            else:
                yield from self.encode_each(some)

    def encode_each(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word as bytes of ``kind``."""
        for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False):
            yield np.array(found.ids, dtype=self.kind).tobytes()

    def learn(self, words: Iterable[str]) -> None:
        """Remember the ids of words that are not known yet."""
        known, marked, letters, others = self.known, [], set(), set()
        for word in words:
            core = word.rstrip(self.marks)
            # Other letters may turn into a letter and a sign, which would stay with the marks.
            if core.isalpha() and (len(core) == len(word) or core[-1].isascii()):
                letters.add(core)
                if len(core) < len(word):
                    marked.append((word, core, word[len(core) :]))
                    others.add(marked[-1][2])
            else:
                others.add(word)
        for unknown, encode in ((letters, self.encode_letters), (others, self.encode_each)):
            unknown = [word for word in unknown if word not in known]
            known.update(zip(unknown, encode(unknown), strict=True))
        for word, core, marks in marked:
            known[word] = known[core] + known[marks]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as bytes of ``kind``."""
        parts = [text.replace("\n", " ").split(" ") for text in texts]
        words = set().union(*parts)
        if new := words.difference(self.known):
            if len(self.known) + len(new) > MEMORY:
                self.known.clear()
                new = words
            self.learn(new)
        return [b"".join(map(self.known.__getitem__, part)) for part in parts]


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """The worker's tokenizer, kept from task to task with the words it knows."""
    if definition not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[definition] = WordTokenizer(definition)
    return _tokenizers[definition]


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, rows_at_once: int = 256) -> DataFrame:
    """Write the ids of every whole text of ``docs`` to ``folder``, each document followed by ``end_id``.

    Documents go in ascending order of doc_id: null ids first, rows that share an id by their texts.  A null text
    is as an empty one and has the end id alone.  Returns the table of parts.  A task that is run again writes
    files with new names, and only those of the attempt that Spark accepted are listed.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        end = np.array([end_id], dtype=tokenizer.kind).tobytes()
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}"
        store, path = fs.FileSystem.from_uri(f"{folder}/{name}")
        sizes, documents, stream = [np.zeros(1, np.int64)], [], None
        for batch in batches:
            for at in range(0, batch.num_rows, rows_at_once):
                if stream is None:
                    store.create_dir(os.path.dirname(path))
                    stream = store.open_output_stream(f"{path}.ids")
                part = batch.slice(at, rows_at_once)
                found = tokenizer.encode([text or "" for text in part.column("text").to_pylist()])
                stream.write(b"".join(ids + end for ids in found))
                sizes.append(np.array([len(ids) // tokenizer.kind.itemsize + 1 for ids in found], np.int64))
                documents.append(part.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False))
        if stream is None:
            return
        stream.close()
        offsets = np.cumsum(np.concatenate(sizes)).astype("<u8")
        for end_of_name, values in (("offsets", offsets), ("documents", np.concatenate(documents).astype("<i8"))):
            with store.open_output_stream(f"{path}.{end_of_name}") as out:
                out.write(values.tobytes())
        yield pa.RecordBatch.from_pydict({
            "position": pa.array([TaskContext.get().partitionId()], pa.int32()), "name": [name],
            "width": pa.array([tokenizer.kind.itemsize], pa.int32()), "n_ids": [int(offsets[-1])]})

    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange("doc_id")
    parts = ordered.sortWithinPartitions("doc_id", "text").mapInArrow(
        run, "position int, name string, width int, n_ids bigint")
    parts.write.parquet(f"{folder}/written")
    # One short row for each part: their running sum is taken here.
    rows, base = [], 0
    for row in sorted(spark.read.parquet(f"{folder}/written").collect()):
        rows.append((*row, base))
        base += row["n_ids"]
    listed = spark.createDataFrame(rows, "position int, name string, width int, n_ids bigint, base bigint")
    listed.coalesce(1).write.parquet(f"{folder}/parts")
    return spark.read.parquet(f"{folder}/parts")


def _mapped(folder: str, name: str, kind: str) -> np.ndarray:
    """A file as an array: mapped into memory where it is local, else read."""
    store, path = fs.FileSystem.from_uri(f"{folder}/{name}")
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype=kind, mode="r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), dtype=kind)


def read_token_files(spark: SparkSession, folder: str, ids_at_once: int = 1 << 20) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in a written corpus.

    ``start`` counts the ids of all documents before it; ``ids`` holds its own as unsigned 32-bit integers.
    """
    parts = spark.read.parquet(f"{folder}/parts")
    count = max(parts.count(), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            ids = _mapped(folder, f"{part['name']}.ids", f"<u{part['width']}")
            offsets = _mapped(folder, f"{part['name']}.offsets", "<u8").astype(np.int64)
            documents = _mapped(folder, f"{part['name']}.documents", "<i8")
            low = 0
            while low < len(documents):
                high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + ids_at_once, side="right")) - 1)
                cut = offsets[low : high + 1]
                plain = ids[cut[0] : cut[-1]].astype("<u4")
                names = documents[low:high]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64(), mask=names == NO_ID), pa.array(cut[:-1] + part["base"], pa.int64()),
                     pa.array(np.diff(cut), pa.int64()),
                     pa.Array.from_buffers(pa.binary(), high - low, [
                         None, pa.py_buffer(((cut - cut[0]) * 4).astype(np.int32)), pa.py_buffer(plain)])],
                    ["doc_id", "start", "n_tokens", "ids"])
                low = high

    return parts.repartitionByRange(count, "position").mapInArrow(
        run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files and return where each document lies in them, with a checksum of its ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = work_dir(spark, "token-files")
    write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), folder, end_id=2)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
