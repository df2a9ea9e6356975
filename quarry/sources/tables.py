"""Reading named parquet tables from a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.session import scratch_path


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Column pruning and filter pushdown reach the scan because callers select and
    filter on the returned frame lazily.
    """
    return spark.read.parquet(table_path(data_dir, name))


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """CSV files with header lines as one table.

    With a schema each of its columns is found by its name in the header and turned
    into its type; a value that can't be is null. Without one, types are inferred.
    Texts stay as they are, line breaks in quotes included, so a file is read by one
    task. An empty text can't be told from a missing one and is null.
    """
    reader = spark.read.option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"')
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    rows = reader.csv(path)
    return rows.select(*[F.nullif(F.col(f"`{f.name}`"), F.lit("")).try_cast(f.dataType).alias(f.name)
                         for f in StructType.fromDDL(schema)])


def write_csv(table: DataFrame, path: str, rows_in_file: int = 100_000) -> None:
    """CSV files with header lines, as ``read_csv`` reads them."""
    (table.write.option("header", True).option("quote", '"').option("escape", '"').option("maxRecordsPerFile", rows_in_file)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_tables(spark: SparkSession, job: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write the tables that a job makes, each by its name, into a new folder of
    the shared storage, and return them as read from there."""
    folder = scratch_path(spark, job)
    for name, table in tables.items():
        table.write.parquet(table_path(folder, name))
    return {name: read_table(spark, folder, name) for name in tables}
