"""Language identification by compression.

Each language is a raw-content zstandard dictionary made of labelled texts.  A text belongs to the
language whose dictionary lets it be written in the fewest bytes; the margin to the next language tells how
sure that is.  What margin is usual depends on the language and on the length of the text, and is measured on labelled
texts that the dictionaries do not hold; texts of mixed or unknown languages stay far below it.  Texts are compared by their letters alone, in lower case, so that digits, markup and
addresses say nothing about the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
LEVEL = 6
#: One in so many of the sampled documents measures the usual margins, by its first characters.
MEASURED, MEASURED_CHARS = 4, 8000
#: Fewer texts of a length do not tell what margin is usual.
LEAST_TEXTS = 20
#: Halves of a text with fewer bytes of letters are not judged by themselves.
LEAST_HALF = 128
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


class Profiles(NamedTuple):
    """What is known of the languages, the most frequent first."""

    languages: list[str]
    dictionaries: list[bytes]
    #: For each language (bytes of letters, least margin of a clear text of this length), the shortest first.
    margins: dict[str, list[tuple[int, float]]] = {}

    def least_margin(self, language: str, size: int) -> float:
        """The margin from which a text with ``size`` bytes of letters is clearly of this language.

        Between two measured lengths the lower margin holds.  Beyond the longest one the bytes that the dictionary
        saves stay the same, so their share falls.  Texts too short to be measured are clear with any margin.
        """
        known = self.margins.get(language, [])
        below = [m for m in known if m[0] <= size]
        if not below:
            return 0.0
        if len(below) == len(known):
            return below[-1][1] * below[-1][0] / size
        return min(below[-1][1], known[len(below)][1])


def letters(text: str) -> bytes:
    """The words of a text in lower case, without digits and ASCII punctuation."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS).split()) + b" "


def fit_profiles(labelled: DataFrame, documents_per_language: int = 600, chars_per_document: int = 500,
                 dictionary_bytes: int = 250_000) -> Profiles:
    """Dictionaries from a sample of ``labelled`` (doc_id, text, lang) that is bounded by the parameters.

    The sample is the ``documents_per_language`` documents of each language with the smallest hashed ids.
    Only ids and labels are read to choose it.  Rows without an id, a text or a label are not learned from.
    A quarter of the sample also measures the usual margins, against dictionaries made of the rest.
    """
    ids = labelled.filter(F.col("lang").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = ids.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= documents_per_language).select("doc_id", "n").collect()
    chosen, measured = [r[0] for r in sample], {r[0] for r in sample if r[1] % MEASURED == 0}
    counts = {r["lang"]: r["count"] for r in ids.groupBy("lang").count().collect()}
    rows = labelled.filter(F.col("doc_id").isin(chosen) & F.col("text").isNotNull()).select(
        "lang", "doc_id", F.xxhash64("doc_id").alias("key"), F.substring("text", 1, chars_per_document).alias("text"),
        F.when(F.col("doc_id").isin(list(measured)), F.substring("text", 1, MEASURED_CHARS)).alias("more")
    ).filter(F.col("lang").isNotNull()).collect() if chosen else []
    parts: dict[str, list[bytes]] = {}
    others: dict[str, list[bytes]] = {}
    for row in sorted(rows, key=lambda r: (r["key"], r["text"])):
        parts.setdefault(row["lang"], []).append(letters(row["text"]))
        if row["doc_id"] not in measured:
            others.setdefault(row["lang"], []).append(parts[row["lang"]][-1])
    languages = sorted((lang for lang, p in parts.items() if b"".join(p).strip()), key=lambda x: (-counts[x], x))
    rest = Profiles(languages, [b"".join(others.get(lang, []))[:dictionary_bytes] for lang in languages])
    margins = usual_margins(rest, [(row["lang"], letters(row["more"])) for row in rows if row["more"]]) if all(rest.dictionaries) else {}
    return Profiles(languages, [b"".join(parts[lang])[:dictionary_bytes] for lang in languages], margins)


def usual_margins(profiles: Profiles, labelled: list[tuple[str, bytes]]) -> dict[str, list[tuple[int, float]]]:
    """For each language and length half the margin that 19 of 20 of the ``labelled`` texts (language, letters) reach.

    The lengths are powers of two; each text counts at all that it reaches, by its beginning.  A text that is taken
    for another language has no margin.
    """
    model, found = Classifier(profiles), {}
    for language, plain in labelled:
        for power in range(5, len(plain).bit_length()):
            guess, margin = model.compare(plain[: 1 << power])
            found.setdefault((language, 1 << power), []).append(margin if guess == language else 0.0)
    margins: dict[str, list[tuple[int, float]]] = {}
    for (language, size), reached in sorted(found.items()):
        if len(reached) >= LEAST_TEXTS:
            margins.setdefault(language, []).append((size, sorted(reached)[len(reached) // 20] / 2))
    return margins


class Classifier:
    """Compressors of all languages in one Python worker."""

    def __init__(self, profiles: Profiles):
        self.languages, self.compressors = profiles.languages, []
        for content in profiles.dictionaries:
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False))

    def classify(self, text: str | None) -> tuple[str, float, int]:
        """(language, margin from 0 to 1, bytes of letters); equal sizes go to the more frequent language."""
        if not self.languages or text is None or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0
        plain = letters(text)
        return *self.compare(plain), len(plain)

    def compare(self, plain: bytes) -> tuple[str, float]:
        """(language, margin) of the letters of a text."""
        sizes = [len(c.compress(plain)) for c in self.compressors]
        best = min(range(len(sizes)), key=sizes.__getitem__)
        others = sizes[:best] + sizes[best + 1 :]
        return self.languages[best], 1 - sizes[best] / min(others) if others else 1.0


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """(doc_id, language, margin, letters) for every row of ``docs``, from the whole text.

    A null text or one without any letter is ``und`` with margin 0, as is every text when there are no
    profiles.  Rows keep their ids, repeated and null ones too; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Classifier(shared.value)
        for batch in batches:
            found = [model.classify(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64()), pa.array([f[2] for f in found], pa.int64())],
                ["doc_id", "language", "margin", "letters"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, language string, margin double, letters bigint")


def is_clear(model: Classifier, profiles: Profiles, text: str | None) -> bool:
    """Whether a text has a usual margin for its language and length, and both of its halves are in that language."""
    language, margin, size = model.classify(text)
    if language == UNDETERMINED or margin < profiles.least_margin(language, size):
        return False
    if size < 2 * LEAST_HALF:
        return True
    plain = letters(text)
    middle = plain.find(b" ", size // 2) + 1
    return all(model.compare(half)[0] == language for half in (plain[:middle], plain[middle:]) if len(half) >= LEAST_HALF)


def keep_identified(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose language is clear.

    Rejected are texts without letters, texts whose margin is far below what is usual for their language and length,
    as it is for those in a language that was not learned, and texts whose halves are in different languages.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Classifier(shared.value)
        for batch in batches:
            yield batch.filter(pa.array([is_clear(model, shared.value, text.as_py()) for text in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(modulus: int):
    """Whether a document is set aside for evaluation: the crc32 of its id as text is divisible by ``modulus``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled four fifths of the corpus."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    profiles = fit_profiles(docs.filter(~held_out(5)))
    return identify_languages(docs, profiles).select(
        "doc_id", held_out(5).alias("held_out"), F.col("language").alias("lang_pred"), F.col("margin").alias("score"))
