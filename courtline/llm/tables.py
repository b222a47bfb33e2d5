"""Where the corpus operators keep tables between their steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from courtline.session import work_dir

#: Row groups end at 32 MB and may hold a single row: some tables have rows of several MB, and a row group is in memory
#: as a whole when it is written and again when it is read.
ROW_GROUPS = {"parquet.block.size": str(32 << 20), "parquet.page.size.row.check.min": "1"}


def unused(name: str, columns: list[str]) -> str:
    """``name``, with underscores added until no column has it; Spark takes no notice of case."""
    taken = {column.lower() for column in columns}
    while name.lower() in taken:
        name += "_"
    return name


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the session's shared checkpoint folder.

    Later steps read the files, so a lost executor costs them no earlier step.
    """
    path = work_dir(df.sparkSession, name)
    df.write.options(**ROW_GROUPS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
