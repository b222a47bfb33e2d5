"""Readers for the landing tables of the feed.

Each table is one Parquet dataset named ``<name>.parquet`` inside a landing folder.  Reading through
``spark.read.parquet`` keeps column pruning and filter pushdown: jobs that need a few columns of the
document table never read the document bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PBP_DOCUMENTS = "pbp_documents"
SCHEDULE_FEED = "schedule_feed"
PLAYER_FEED = "player_feed"
TEAM_FEED = "team_feed"
GAME_SHEETS = "game_sheets"

_TEAM_REF = T.StructType([T.StructField("tid", T.LongType()), T.StructField("ta", T.StringType())])

SCHEDULE_GAME = T.StructType(
    [
        T.StructField("gid", T.StringType()),
        T.StructField("gcode", T.StringType()),
        T.StructField("gdte", T.StringType()),
        T.StructField("an", T.StringType()),
        T.StructField("ac", T.StringType()),
        T.StructField("ast", T.StringType()),
        T.StructField("stt", T.StringType()),
        T.StructField("h", _TEAM_REF),
        T.StructField("v", _TEAM_REF),
    ]
)

SCHEDULE_FEED_SCHEMA = T.StructType(
    [
        T.StructField("season", T.IntegerType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField(
            "mscd",
            T.StructType([T.StructField("mon", T.StringType()), T.StructField("g", T.ArrayType(SCHEDULE_GAME))]),
        ),
    ]
)

PLAYER_FEED_SCHEMA = T.StructType(
    [
        T.StructField("person_id", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("published_at", T.TimestampType()),
        *[
            T.StructField(name, T.StringType())
            for name in ("first_name", "last_name", "team_id", "jersey")
        ],
        T.StructField("is_active", T.BooleanType()),
        *[
            T.StructField(name, T.StringType())
            for name in (
                "pos",
                "height_feet",
                "height_inches",
                "weight_pounds",
                "date_of_birth_utc",
                "college_name",
                "country",
            )
        ],
        T.StructField(
            "draft",
            T.StructType(
                [T.StructField(n, T.StringType()) for n in ("team_id", "pick_num", "round_num", "season_year")]
            ),
        ),
        T.StructField(
            "teams",
            T.ArrayType(
                T.StructType(
                    [T.StructField(n, T.StringType()) for n in ("team_id", "season_start", "season_end")]
                )
            ),
        ),
    ]
)

TEAM_FEED_SCHEMA = T.StructType(
    [
        T.StructField("team_id", T.StringType()),
        T.StructField("is_franchise", T.BooleanType()),
        *[
            T.StructField(n, T.StringType())
            for n in ("city", "full_name", "tricode", "nickname", "conf_name", "div_name")
        ],
    ]
)

PBP_DOCUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("gid", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

GAME_SHEETS_SCHEMA = T.StructType(
    [
        T.StructField("sheet_id", T.LongType()),
        T.StructField("gid", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField(
            "officials",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("official_id", T.LongType()),
                        T.StructField("name", T.StringType()),
                        T.StructField("role", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField(
            "starters",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("p", T.IntegerType()),
                        T.StructField("tid", T.LongType()),
                        T.StructField("players", T.ArrayType(T.LongType())),
                    ]
                )
            ),
        ),
    ]
)

SCHEMAS = {
    PBP_DOCUMENTS: PBP_DOCUMENTS_SCHEMA,
    SCHEDULE_FEED: SCHEDULE_FEED_SCHEMA,
    PLAYER_FEED: PLAYER_FEED_SCHEMA,
    TEAM_FEED: TEAM_FEED_SCHEMA,
    GAME_SHEETS: GAME_SHEETS_SCHEMA,
}


def table_path(landing_dir: str, name: str) -> str:
    return f"{landing_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Read one landing table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(landing_dir, name))


#: Session setting: the number of partitions that landed documents are dealt to before they are parsed.  Unset, they are
#: parsed where they are read.  It helps with a landing of few large row groups, which has fewer splits than cores.
PARSE_PARTITIONS = "spark.courtline.parse.partitions"


def read_documents(spark: SparkSession, landing_dir: str) -> DataFrame:
    documents = read_table(spark, landing_dir, PBP_DOCUMENTS)
    partitions = spark.conf.get(PARSE_PARTITIONS, None)
    return documents.repartition(int(partitions), "doc_id") if partitions else documents


def read_schedule_feed(spark: SparkSession, landing_dir: str) -> DataFrame:
    return read_table(spark, landing_dir, SCHEDULE_FEED)


def read_player_feed(spark: SparkSession, landing_dir: str) -> DataFrame:
    return read_table(spark, landing_dir, PLAYER_FEED)


def read_team_feed(spark: SparkSession, landing_dir: str) -> DataFrame:
    return read_table(spark, landing_dir, TEAM_FEED)


def read_game_sheets(spark: SparkSession, landing_dir: str) -> DataFrame:
    return read_table(spark, landing_dir, GAME_SHEETS)


def read_json_feed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read landed whole-file JSON feed documents (one document per file) with an explicit schema."""
    return spark.read.schema(schema).option("multiLine", True).option("mode", "PERMISSIVE").json(path)
