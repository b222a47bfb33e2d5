"""Personal data in texts, found with SQL expressions alone.

For each kind of data a regular expression proposes spans, a validator (number ranges, digit counts, the
Luhn sum, the remainder modulo 97) confirms them, and words just before a span raise its score.  E-mail
addresses, IP addresses, card numbers and international telephone numbers count whatever their score;
account numbers (IBAN) must pass their checksum, and telephone numbers without a country code need a telling word.

The expressions use possessive quantifiers and start only where a run of fitting characters starts, so their
time is in proportion to the text, whatever it holds.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters before a span in which words are looked for.
CONTEXT = 40
#: Spans put in place at a time; see :func:`_placed`.
BLOCK = 256


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    digits = _digits(value)
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def _is_ip(value: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return value.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _is_iban(value: Column) -> Column:
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    remainder = F.aggregate(F.split(turned, ""), F.lit(0), lambda r, c: F.when(
        c.between("0", "9"), (r * 10 + F.ascii(c) - 48) % 97).when(c == "", r).otherwise((r * 100 + F.ascii(c) - 55) % 97))
    return F.length(plain).between(15, 34) & (remainder == 1)


class Kind(NamedTuple):
    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    words: str  #: words that raise the score when they stand before the span
    least: float  #: score that a span needs; 0.6 without and 0.9 with such a word


KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda v: F.lit(True), "mail|contact|write|reach", 0),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip, r"\bip\b|address|host|server|login", 0),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", _is_card, "card|visa|credit|pay", 0),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(10, 15),
         "phone|call|tel|mobile|fax", 0),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
         _is_iban, "iban|account|bank|transfer", 0),
    Kind("local_phone", r"(?<![0-9+.-])(?<!\+[0-9]{1,3}[ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[.-][0-9]{4}(?![0-9.-])",
         lambda v: F.lit(True), "phone|call|tel|mobile|fax", 0.9),
]
BASE = 4  #: The first so many kinds count whatever their score.

_SPAN = "struct<start:int,place:int,end:int,kind:string,score:double>"


def _placed(gaps: Column, found: Column) -> Column:
    """(start, end, value, before) of each match, from the matches and the texts between them.

    The running position goes through blocks of matches, each of which gathers its own list, so that a text with
    very many matches does not copy one long list for each of them.
    """
    pairs = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, value: F.struct(
        F.length(gap).alias("gap"), value.alias("value"), F.right(gap, F.lit(CONTEXT)).alias("before")))
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(found) - 1) / BLOCK).cast("int")),
                         lambda i: F.slice(pairs, i * BLOCK + 1, BLOCK))
    kind = "array<struct<start:int,end:int,value:string,before:string>>"

    def state(at: Column, done: Column) -> Column:
        return F.struct(at.cast("int").alias("at"), done.alias("done"))

    def add(acc: Column, pair: Column) -> Column:
        start = acc["at"] + pair["gap"]
        end = start + F.length(pair["value"])
        return state(end, F.concat(acc["done"], F.array(F.struct(
            start.alias("start"), end.alias("end"), pair["value"].alias("value"), pair["before"].alias("before"))).cast(kind)))

    def block(acc: Column, part: Column) -> Column:
        own = F.aggregate(part, state(acc["at"], F.array().cast(kind)), add)
        return state(own["at"], F.concat(acc["done"], F.array(own["done"])))

    return F.flatten(F.aggregate(blocks, state(F.lit(0), F.array().cast(f"array<{kind}>")), block, lambda acc: acc["done"]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of ``docs``, from the whole text.

    A span has start and end (characters, end exclusive), kind, its place in the order of kinds, and score;
    spans are in the order of start, then kind.  Within a kind they do not overlap.  A null or empty text has
    none.  Rows keep their ids, repeated and null ones too; other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    matched = docs.select("doc_id", *[c for i, k in enumerate(KINDS) for c in (
        F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)).alias(f"found{i}"), F.split(text, k.pattern, -1).alias(f"gaps{i}"))])
    none = F.array().cast(f"array<{_SPAN}>")

    def confirmed(i: int, kind: Kind) -> Column:
        def span(x: Column) -> Column:
            score = F.when(F.lower(x["before"]).rlike(kind.words), 0.9).otherwise(0.6)
            return F.struct(x["start"].alias("start"), F.lit(i).alias("place"), x["end"].alias("end"),
                            F.lit(kind.name).alias("kind"), score.alias("score")).cast(_SPAN)

        real = F.filter(_placed(F.col(f"gaps{i}"), F.col(f"found{i}")), lambda x: kind.confirmed(x["value"]))
        scored = F.filter(F.transform(real, span), lambda s: s["score"] >= kind.least)
        return F.when(F.size(f"found{i}") > 0, scored).otherwise(none)

    return matched.select("doc_id", F.array_sort(F.concat(*[confirmed(i, k) for i, k in enumerate(KINDS)])).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans as text, and a digest of the plain kinds."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))

    def count(place: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["place"] == place)).cast("bigint").alias(f"n_{KINDS[place].name}")

    return found.select("doc_id", *[count(i) for i in range(BASE)],
                        F.sha2(_listed(F.filter("spans", lambda s: s["place"] < BASE)), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
