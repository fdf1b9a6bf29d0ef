"""Written intermediate tables and gapless numbering, shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabeval.sources.tables import run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of the session's shared checkpoint folder and read it back.

    Later steps then start from files, so a lost executor costs a reread and not a recomputation.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Rows that share one cell of a numbering, about; a cell is sorted by one task.
CELL_ROWS = 50_000


def number_within(df: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the rows of each ``key`` numbered from 0 without gaps.

    Every key is dealt over hashed cells, so that one task never sorts a whole key. Rows are
    numbered inside a cell in the order of ``order``, after the counts of the cells before it.
    ``df`` is read three times and should be a stored table.
    """
    cells = 64 + df.count() // CELL_ROWS
    dealt = df.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)))
    before = Window.partitionBy(key).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(key, "_cell").agg(F.count("*").alias("_n"))
              .select(F.col(key).alias("_key"), F.col("_cell").alias("_of"),
                      F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(key, "_cell").orderBy(*order)
    return (dealt.withColumn("_row", F.row_number().over(inside))
            .join(starts, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_cell") == F.col("_of")))
            .withColumn(name, F.col("_start") + F.col("_row") - 1)
            .drop("_cell", "_row", "_key", "_of", "_start"))


def number_in_order(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the place of each row in ascending ``order``, from 0 without gaps.

    The rows are range-sorted over all tasks, so a value that many rows share should be followed by
    a finer column. Each task numbers its range; the sizes of the ranges before it, one number for
    each partition, are added. Nulls come first, strings go by their bytes, equal rows in any order.
    """
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    rows = stored(placed, "ordered")
    # The upper bits of the id are the partition, the lower 33 the row in it.
    sizes = rows.groupBy(F.shiftright("_at", 33).alias("_range")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return (rows.join(F.broadcast(starts), F.shiftright("_at", 33) == F.col("_range"))
            .withColumn(name, F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("_at", "_range", "_start"))
