"""Written intermediate tables and exact positions, used by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..sources.tables import save_and_reload

#: Rows that one numbering cell is meant to hold.
CELL_ROWS = 20_000


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: later stages, and stages repeated after a lost
    executor, start from the files.
    """
    return save_and_reload(df, fresh_dir(df.sparkSession, label))


def numbered(df: DataFrame, groups: list[str], first: Column, spread: Column, rows: int,
             column: str = "position") -> DataFrame:
    """Number the rows of each group from 0 without a gap, no group in one task.

    Rows are ordered by ``first`` (an integer of few values, such as a
    priority) and then by a hash of ``spread``, which should differ between
    rows. ``rows`` is the size of ``df`` and sets how many hash cells each
    group is dealt into; each cell is sorted alone and starts where the cells
    before it end. ``df`` is read twice and must not change between reads.
    """
    cells = max(1, -(-rows // CELL_ROWS))
    dealt = df.select("*", first.cast("int").alias("_first"), F.xxhash64(spread).alias("_hash"))
    dealt = dealt.withColumn("_cell", F.pmod("_hash", F.lit(cells)).cast("int"))
    cell = [*groups, "_first", "_cell"]
    sizes = dealt.groupBy(*cell).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_first", "_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*cell, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(*cell).orderBy("_hash", spread)) - 1
    return (dealt.withColumn("_inside", inside).join(starts, cell)
            .withColumn(column, F.col("_start") + F.col("_inside"))
            .drop("_first", "_hash", "_cell", "_inside", "_start"))
