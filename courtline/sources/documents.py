"""Parsing of landed play-by-play documents.

A document body is JSON ``{"g": {"mid", "gid", "gcode", "next", "pd": [{"p", "pla": [play, ...]}]}}``.
A body whose fields all have their expected types is read straight into typed columns.  Any other body is parsed into a
VARIANT value that knows the type of every leaf.  Its fields are taken as text and converted with ``try_cast``: integer
text such as ``"12"`` becomes 12, while values of the wrong shape become null instead of making the whole document
unreadable.  The whole parse is a map-side projection: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PLAY_FIELDS = [
    ("evt", "int"),
    ("cl", "string"),
    ("de", "string"),
    ("locX", "int"),
    ("locY", "int"),
    ("opt1", "int"),
    ("mtype", "int"),
    ("etype", "int"),
    ("opid", "string"),
    ("tid", "bigint"),
    ("pid", "bigint"),
    ("hs", "int"),
    ("vs", "int"),
]

_SPARK_TYPES = {"int": T.IntegerType(), "bigint": T.LongType(), "string": T.StringType()}
PLAY_TYPE = T.StructType([T.StructField(n, _SPARK_TYPES[t]) for n, t in PLAY_FIELDS])
PERIODS_TYPE = T.ArrayType(
    T.StructType([T.StructField("p", T.IntegerType()), T.StructField("pla", T.ArrayType(PLAY_TYPE))])
)
#: The lists of periods and plays with every field as text.
_TEXT_PERIODS = f"array<struct<p:string,pla:array<struct<{','.join(f'{name}:string' for name, _ in PLAY_FIELDS)}>>>>"

# Reasons a fetch cannot be loaded, checked in this order.
REASON_STATUS, REASON_EMPTY, REASON_UNPARSABLE = "status", "empty", "unparsable"

PARSED_COLUMNS = ["doc_id", "gid", "fetched_at", "status", "ok", "reason", "gcode", "mid", "periods", "body_chars"]
STATUS_COLUMNS = ["doc_id", "gid", "fetched_at", "status", "ok", "reason", "gcode", "body_chars"]


def _typed_play(raw: Column) -> Column:
    return F.struct(*[raw[name].try_cast(t).alias(name) for name, t in PLAY_FIELDS])


def _typed_periods(raw: Column) -> Column:
    """Typed periods and plays; entries of the lists that are no objects are left out."""
    return F.transform(
        F.filter(raw, lambda period: period.isNotNull()),
        lambda period: F.struct(
            period["p"].try_cast("int").alias("p"),
            F.transform(F.filter(period["pla"], lambda play: play.isNotNull()), _typed_play).alias("pla"),
        ),
    )


def _listed(periods: Column) -> Column:
    """Typed periods without null entries in the lists."""
    return F.transform(F.array_compact(periods), lambda period: F.struct(
        period["p"].alias("p"), F.array_compact(period["pla"]).alias("pla")))


def _evaluate_once(*columns: Column) -> Column:
    """Wrap expensive expressions in a one-row generator.

    Filters on generator output cannot be pushed below the generator, so the optimizer cannot copy the
    JSON parse into a later filter's conditions; each document is parsed exactly once.
    """
    return F.inline(F.array(F.struct(*columns)))


#: Periods with typed fields, but positions of shots as text: some documents have them so.
_USUAL_PERIODS = PERIODS_TYPE.simpleString().replace("locX:int,locY:int", "locX:string,locY:string")
#: Periods as far as the usability of a fetch depends on them.
_ANY_PERIODS = "array<struct<>>"
#: Plain JSON only, as :func:`try_parse_json` accepts it; a body with any other type or form is marked in ``_odd``.
_STRICT = {"columnNameOfCorruptRecord": "_odd", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parsed(documents: DataFrame, keep: tuple[str, ...], periods: str) -> DataFrame:
    """The fetches with the ``reason`` why each is unusable (null if it is not) and their body in one of two forms.

    ``_game`` is the typed game of a body that fits ``periods``, the type of its periods; ``_list`` has any other body
    as VARIANT value.

    The body is parsed as an element of a list, between or before hashes of the body.  Whatever follows the document
    in the body breaks the list or takes a hash's place, so only a body that is one JSON value and nothing else has
    the hashes as its neighbours.
    """
    # A repeated field is unusual but valid JSON; one of its values counts.
    documents.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    checksum = F.xxhash64("body")
    mark = F.concat(F.lit('{"h":'), checksum.cast("string"), F.lit("}"))
    framed = F.concat(F.lit('{"b":['), mark, F.lit(","), "body", F.lit(","), mark, F.lit("]}"))
    listed = F.concat(F.lit("["), "body", F.lit(","), F.col("_checksum").cast("string"), F.lit("]"))
    form = f"b array<struct<h:bigint,g:struct<mid:bigint,gcode:variant,pd:{periods}>>>, _odd string"
    attempted = (F.col("status") == 200) & (F.col("body") != "")
    read = documents.select(
        "doc_id", "gid", "fetched_at", "status", "body", *keep,
        _evaluate_once(F.when(attempted, F.from_json(framed, form, _STRICT)).alias("_typed"), checksum.alias("_checksum")),
    )
    parts, game = F.col("_typed.b"), F.col("_typed.b")[1]["g"]
    fits = (
        F.col("_typed._odd").isNull() & (F.size(parts) == 3)
        & (parts[0]["h"] == F.col("_checksum")) & (parts[2]["h"] == F.col("_checksum"))
        & (F.schema_of_variant(game["gcode"]) == "STRING") & game["pd"].isNotNull()
        # A position such as 1.0 is a whole number, which its text does not tell.
        & ~F.contains("body", F.lit(".0"))
    )
    typed = read.select("doc_id", "gid", "fetched_at", "status", "body", *keep, "_checksum", _evaluate_once(F.when(fits, game).alias("_game")))
    parsed = typed.select("*", _evaluate_once(F.when(attempted & F.col("_game").isNull(), F.try_parse_json(listed)).alias("_list")))
    readable = F.col("_game").isNotNull() | (
        (F.try_variant_get("_list", "$[1]", "bigint") == F.col("_checksum"))
        & (F.schema_of_variant(F.try_variant_get("_list", "$[0].g.gcode", "variant")) == "STRING")
        & F.try_variant_get("_list", "$[0].g.pd", "array<variant>").isNotNull()
    )
    reason = (
        F.when(~F.coalesce(F.col("status") == 200, F.lit(False)), F.lit(REASON_STATUS))
        .when(F.col("body").isNull() | (F.col("body") == ""), F.lit(REASON_EMPTY))
        .when(~F.coalesce(readable, F.lit(False)), F.lit(REASON_UNPARSABLE))
    )
    gcode = F.coalesce(F.try_variant_get("_game.gcode", "$", "string"), F.try_variant_get("_list", "$[0].g.gcode", "string"))
    return parsed.select("*", _evaluate_once(reason.alias("reason"))).withColumns({
        "ok": F.col("reason").isNull(),
        "gcode": F.when(F.col("reason").isNull(), gcode),
        "body_chars": F.length("body").cast("bigint"),
    })


def parse_documents(documents: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per fetch: its identity, whether it is usable, why not, and the typed document.

    ``ok`` holds when the status is 200 and the body is JSON with a text ``g.gcode`` and an array
    ``g.pd``; otherwise ``reason`` is 'status', 'empty' (null or empty body) or 'unparsable', and the
    document columns are null.  ``body_chars`` is the body length in characters; columns named in
    ``keep`` are passed through.
    """
    mid = F.try_variant_get("_list", "$[0].g.mid", "string").try_cast("bigint")
    periods = _typed_periods(F.try_variant_get("_list", "$[0].g.pd", _TEXT_PERIODS))
    usual = F.col("_game.pd").try_cast(PERIODS_TYPE)
    # Only a body with the word can have null entries; looking at each play takes as long as the parse.
    usual = F.when(F.contains("body", F.lit("null")), _listed(usual)).otherwise(usual)
    typed = _parsed(documents, keep, _USUAL_PERIODS).select(
        *STATUS_COLUMNS, *keep,
        _evaluate_once(
            F.when(F.col("ok"), F.when(F.col("_game").isNotNull(), F.col("_game.mid")).otherwise(mid)).alias("mid"),
            F.when(F.col("ok"), F.when(F.col("_game").isNotNull(), usual).otherwise(periods)).alias("periods"),
        ),
    )
    return typed.select(*PARSED_COLUMNS, *keep)


def fetch_status(documents: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Usability, reason and game code of every fetch, by the rule of :func:`parse_documents`, without the plays.

    Jobs that only choose, count or set aside fetches use this: it takes a third of the time.
    """
    return _parsed(documents, keep, _ANY_PERIODS).select(*STATUS_COLUMNS, *keep)


# Cross-check SQL (DuckDB dialect) over the document table registered as a view; tests compare the
# quarantine with it.
QUARANTINE_SQL = """
SELECT doc_id, gid, fetched_at, status,
       CASE WHEN status IS DISTINCT FROM 200 THEN 'status'
            WHEN body IS NULL OR body = '' THEN 'empty'
            ELSE 'unparsable' END AS reason,
       length(body)::BIGINT AS body_chars
FROM pbp_documents
WHERE NOT coalesce(status = 200 AND body <> '' AND CASE WHEN json_valid(body)
        THEN coalesce(json_type(body, '$.g.gcode') = 'VARCHAR', false)
             AND coalesce(json_type(body, '$.g.pd') = 'ARRAY', false) ELSE false END, false)
"""
