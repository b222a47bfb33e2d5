"""Versioned Parquet tables.

A full refresh writes a complete new version in a folder of its own and only then lists it under ``_versions``.
Readers take the latest listed version, so a failed or half-done refresh leaves the previous one readable, and a
refresh without rows leaves an empty table.  Daily loads replace single partitions inside the current version.
A table keeps the partition columns of its first version.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


class Version(NamedTuple):
    """A listed version of a table."""

    number: int
    folder: str
    schema: T.StructType
    partition_by: tuple[str, ...]


def latest(spark: SparkSession, path: str) -> Version | None:
    """The latest listed version of the table at ``path``; None when nothing was written yet."""
    try:
        row = spark.read.parquet(f"{path}/_versions").orderBy(F.desc("number")).first()
    except AnalysisException:
        return None
    if row is None:
        return None
    return Version(row["number"], row["folder"], T.StructType.fromJson(json.loads(row["schema"])), tuple(row["partition_by"]))


def current_version(spark: SparkSession, path: str) -> int | None:
    version = latest(spark, path)
    return None if version is None else version.number


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of the current version."""
    version = latest(spark, path)
    if version is None:
        return None
    return spark.read.schema(version.schema).parquet(f"{path}/{version.folder}").select(version.schema.fieldNames())


def _list(spark: SparkSession, path: str, version: Version) -> None:
    row = (version.number, version.folder, version.schema.json(), list(version.partition_by))
    listed = spark.createDataFrame([row], "number int, folder string, schema string, partition_by array<string>")
    listed.coalesce(1).write.mode("append").parquet(f"{path}/_versions")


def _next(df: DataFrame, before: Version | None, partition_by: tuple[str, ...]) -> Version:
    if before is not None and before.partition_by != partition_by:
        raise ValueError(f"the table is partitioned by {before.partition_by}, not by {partition_by}")
    nullable = T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema])
    number = 1 if before is None else before.number + 1
    return Version(number, f"version-{number}-{uuid.uuid4().hex}", nullable, partition_by)


def replace_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), **files: str) -> int:
    """Write ``df`` as a new version of the table and return the version number.  ``files`` are Parquet options."""
    spark = df.sparkSession
    version = _next(df, latest(spark, path), partition_by)
    df.write.partitionBy(*partition_by).options(**files).parquet(f"{path}/{version.folder}")
    _list(spark, path, version)
    return version.number


def replace_partition(df: DataFrame, path: str, column: str, value: dt.date | int | str, **files: str) -> int:
    """Overwrite the partition of the current version whose ``column`` is ``value`` with the rows of ``df``, all of
    which belong there.  Without rows the partition becomes empty.  ``files`` are Parquet options."""
    spark = df.sparkSession
    before = latest(spark, path)
    if before is None:
        return replace_table(df, path, (column,), **files)
    _next(df, before, (column,))
    inside = df.select([name for name in before.schema.fieldNames() if name != column])
    inside.write.mode("overwrite").options(**files).parquet(f"{path}/{before.folder}/{column}={value}")
    return before.number


def replace_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> int:
    """Overwrite only the partitions of the current version that ``df`` holds rows for."""
    spark = df.sparkSession
    before = latest(spark, path)
    if before is None:
        return replace_table(df, path, partition_by)
    _next(df, before, partition_by)
    (
        df.select(before.schema.fieldNames()).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(f"{path}/{before.folder}")
    )
    return before.number
