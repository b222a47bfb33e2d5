"""SentencePiece encoding that keeps the place of every piece in the original text, and decoding.

The text is normalised first: at each position the longest prefix known to the model's compiled character
map is replaced, and every byte written remembers the source byte it came from.  The pieces found in the
normalised text are then projected through that alignment to spans of original bytes.

In a BPE model no piece may hold a space after another character, so the stretches from one run of spaces
to the next are encoded independently.  Each worker remembers the stretches it has met.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

SPACE = "▁"
#: Stretches remembered in a worker before it starts anew; about 200 bytes each.
MEMORY = 200_000


class CharacterMap:
    """A compiled character map: a double-array trie over UTF-8 bytes, then the replacements it points to."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], dtype="<u4").tolist()
        self.replacements = compiled[4 + size :]

    def longest_prefix(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """(length, replacement) of the longest known prefix of ``text[at:]``."""
        found, units = None, self.units
        node = self._child(units[0])
        for i in range(at, len(text)):
            node ^= text[i]
            if node >= len(units) or units[node] & 0x800000FF != text[i]:
                break
            unit = units[node]
            node ^= self._child(unit)
            if unit >> 8 & 1:
                found = i + 1 - at, units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.replacements[found[1] : self.replacements.index(b"\0", found[1])]

    @staticmethod
    def _child(unit: int) -> int:
        return unit >> 10 << ((unit & 512) >> 6)


class PieceEncoder:
    """Encodes and decodes texts with one model; made once for each worker."""

    def __init__(self, model: bytes):
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = model_format.ModelProto.FromString(model)
        if not spec.trainer_spec.byte_fallback or spec.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("the model must have byte fallback and mark spaces before words")
        rules = spec.normalizer_spec
        self.dummy, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.map = CharacterMap(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        rules.precompiled_charsmap, rules.name = b"", "identity"
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = False
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        kinds = model_format.ModelProto.SentencePiece
        self.sizes = np.array([1 if p.type == kinds.BYTE else len(p.piece.replace(SPACE, " ").encode())
                               for p in spec.pieces], dtype=np.int32)
        self.apart = spec.trainer_spec.model_type == model_format.TrainerSpec.BPE and not any(
            re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in spec.pieces)
        self.known: dict[str, bytes] = {}
        self.surfaces = None if self.squeeze or not self.dummy else [
            bytes([int(p.piece[1:-1], 16)]) if p.type == kinds.BYTE else p.piece.replace(SPACE, " ").encode()
            if p.type == kinds.NORMAL else None for p in spec.pieces]

    def normalise(self, text: str) -> tuple[str, np.ndarray | None]:
        """The text with mapped characters and plain spaces, and the source byte of each of its bytes.

        No alignment (None) means that bytes are as in the source, after the space put in front if any.
        """
        if self.map is None and not self.squeeze and SPACE not in text:
            return (" " + text if self.dummy and text else text), None
        source, out, origin, at = text.encode(), bytearray(), [], 0
        while at < len(source):
            match = self.map.longest_prefix(source, at) if self.map else None
            if match is None:
                lead = source[at]
                size = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                match = size, source[at : at + size]
            written = match[1].replace(SPACE.encode(), b" ")
            if self.squeeze and written.startswith(b" ") and (not out or out.endswith(b" ")):
                written = written.lstrip(b" ")
            out += written
            origin += [at] * len(written)
            at += match[0]
        while self.squeeze and out.endswith(b" "):
            out.pop()
            at = origin.pop()
        if self.dummy and out:
            out, origin = b" " + out, [origin[0], *origin]
        return out.decode(), np.array([*origin, at], dtype=np.int32)

    def stretches(self, plain: str) -> list[str]:
        """The independent stretches of a normalised text, each without the one space that every stretch has first."""
        if plain.startswith(" ") and "  " not in plain and not plain.endswith(" "):
            return plain[1:].split(" ")
        found = re.findall(" *[^ ]+| +", plain)
        return [part[1:] if part.startswith(" ") else "\n " + part for part in found]

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """(ids, offsets) of each text: piece i stands for its UTF-8 bytes from offsets[i] to offsets[i + 1]."""
        plain = [self.normalise(text) for text in texts]
        if self.apart:
            parts = [self.stretches(text) for text, _ in plain]
            words = set().union(*parts)
            if new := words.difference(self.known):
                if len(self.known) + len(new) > MEMORY:
                    self.known.clear()
                    new = words
                new = list(new)
                whole = [part[2:] if part.startswith("\n ") else " " + part for part in new]
                for part, ids in zip(new, self.pieces.encode(whole, num_threads=1), strict=True):
                    self.known[part] = np.array(ids, dtype=np.int32).tobytes()
            rows = [np.frombuffer(b"".join(map(self.known.__getitem__, part)), np.int32) for part in parts]
        else:
            rows = [np.array(ids, np.int32) for ids in self.pieces.encode([text for text, _ in plain], num_threads=1)]
        found = []
        for ids, (_, origin) in zip(rows, plain, strict=True):
            ends = np.zeros(len(ids) + 1, dtype=np.int32)
            np.cumsum(self.sizes[ids], out=ends[1:])
            found.append((ids, np.maximum(ends - self.dummy, 0).astype(np.int32) if origin is None else origin[ends]))
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; plain pieces are put together here, anything else is left to the library."""
        ids = ids.tolist()
        try:
            text = b"".join(map(self.surfaces.__getitem__, ids)).decode()
            return text[1:] if text.startswith(" ") else text
        except (AttributeError, TypeError, UnicodeDecodeError):
            return self.decoder.decode(ids)


_encoders: dict[bytes, PieceEncoder] = {}


def _encoder(model: bytes) -> PieceEncoder:
    """The worker's encoder, which takes a while to make and so is kept from task to task."""
    if model not in _encoders:
        _encoders.clear()
        _encoders[model] = PieceEncoder(model)
    return _encoders[model]


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows)))


def encode_pieces(docs: DataFrame, model_path: str, decoded: bool = True, rows_at_once: int = 256) -> DataFrame:
    """(doc_id, ids, offsets, decoded) for every row of ``docs``, from the whole text, without begin or end ids.

    ``offsets`` has one entry more than ``ids``: piece i stands for the UTF-8 bytes of the text from
    offsets[i] to offsets[i + 1]; the bytes of one character that were parted share it.  ``decoded`` is the
    text the ids stand for, null if ``decoded`` is false.  A null text is as an empty one: no ids.  Repeated and null ids of documents are
    kept as they are; other columns are not read.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in batches:
            for at in range(0, batch.num_rows, rows_at_once):
                part = batch.slice(at, rows_at_once)
                found = encoder.encode([text or "" for text in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), _lists([ids for ids, _ in found]), _lists([ends for _, ends in found]),
                     pa.array([encoder.decode(ids) if decoded else None for ids, _ in found], pa.string())],
                    ["doc_id", "ids", "offsets", "decoded"])
        encoder.known.clear()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, ids array<int>, offsets array<int>, decoded string")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece counts of every document, with digests of its ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(docs, model).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
