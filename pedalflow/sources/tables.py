"""Table reads and writes: Parquet folders, named views and save modes.

Tables live as Parquet under a folder, one sub-path per table name. Writes
take an explicit save mode; the default refuses to replace an existing table.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SAVE_MODES = ("error", "errorifexists", "append", "overwrite", "ignore")


def table_path(folder: str, name: str) -> str:
    folder = folder.rstrip("/")
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` under ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_table_in_order(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with ``_order``: its row position in file order (files by path, then row)."""
    return with_table_order(spark.read.parquet(table_path(folder, name)))


def with_split_location(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_block`` (the input split a row was read from) to a direct file scan."""
    return df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.file_block_start").alias("_block"))


def with_table_order(df: DataFrame) -> DataFrame:
    """Add ``_order``, the 0-based position of each row in table order, to a direct file scan."""
    return with_position(with_split_location(df))


def with_position(located: DataFrame, column: str = "_order") -> DataFrame:
    """Number the rows of ``located`` (which carries ``_file`` and ``_block``) in table order.

    Rows may have been filtered since the scan; positions count the remaining
    rows only. Each input split counts its rows, a prefix sum over the splits
    ordered by file and offset gives each split's first position, and a row's
    place inside its split comes from ``monotonically_increasing_id``, which
    grows by one per row within a partition. No task sees more than its own
    split plus the small table of per-split counts.
    """
    cols = [c for c in located.columns if c not in ("_file", "_block")]
    tagged = located.withColumn("_id", F.monotonically_increasing_id())
    splits = tagged.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("_file", "_block", "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(splits, ["_file", "_block"])
            .select(*cols, (F.col("_offset") + F.col("_id") - F.col("_first")).alias(column)))


def save(df: DataFrame, path: str, mode: str = "error", partition_by: list[str] | None = None,
         options: Mapping[str, str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path`` under a save mode.

    ``error`` (the default) raises when the path exists; ``append`` adds
    rows; ``overwrite`` replaces; ``ignore`` leaves an existing table alone.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; use one of {SAVE_MODES}")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.parquet(path)


def save_and_reload(df: DataFrame, path: str, mode: str = "error", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` and return the written table, which also cuts the lineage."""
    save(df, path, mode, partition_by)
    return df.sparkSession.read.parquet(path)


def register_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    """Make each DataFrame visible to SQL under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
