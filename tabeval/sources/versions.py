"""Tables that are replaced as a whole: writers add a new version, readers always find a complete one.

Each version is written to a folder of its own under ``data/``. It counts only from the moment when a
small file that names the folder is moved to ``versions/NUMBER``. The file system lets only one writer
do that, so of two that started from the same version the later one merges again, into the other's.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _file_system(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())


def version_count(spark: SparkSession, table: str) -> int:
    folder, system = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(table, "versions")), _file_system(spark, table)
    return sum(status.getPath().getName().isdigit() for status in system.listStatus(folder)) if system.exists(folder) else 0


def read_version(spark: SparkSession, table: str, number: int | None = None) -> DataFrame:
    """The latest version of ``table``, or the one with this ``number``, from 0."""
    number = version_count(spark, table) - 1 if number is None else number
    stream = _file_system(spark, table).open(spark._jvm.org.apache.hadoop.fs.Path(os.path.join(table, "versions", str(number))))
    try:
        return spark.read.parquet(os.path.join(table, "data", stream.readUTF()))
    finally:
        stream.close()


def _publish(spark: SparkSession, table: str, folder: str, number: int) -> bool:
    """Make a written ``folder`` version ``number``; False if another writer was first."""
    hadoop, system = spark._jvm.org.apache.hadoop.fs, _file_system(spark, table)
    system.mkdirs(hadoop.Path(os.path.join(table, "versions")))
    draft = hadoop.Path(os.path.join(table, "data", f"_{folder}"))
    stream = system.create(draft, False)
    stream.writeUTF(folder)
    stream.close()
    context = hadoop.FileContext.getFileContext(draft.getFileSystem(spark._jsc.hadoopConfiguration()).getUri(), spark._jsc.hadoopConfiguration())
    never_replace = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        context.rename(draft, hadoop.Path(os.path.join(table, "versions", str(number))), never_replace)
    except Py4JJavaError as error:
        if "FileAlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def upsert(rows: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Add ``rows`` to ``table`` in a new version, in place of those with equal ``keys``, and return it.

    Null keys are equal to each other. ``rows`` may not repeat keys, and should be a written table, as
    it is read again whenever another writer was faster. Older versions stay for those who read them.
    """
    spark = rows.sparkSession
    while True:
        number, merged = version_count(spark, table), rows
        if number:
            new = rows.select(*(F.col(k).alias(f"_{i}") for i, k in enumerate(keys)))
            same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_{i}")) for i, k in enumerate(keys)))
            merged = read_version(spark, table, number - 1).join(new, same, "left_anti").unionByName(rows, allowMissingColumns=True)
        folder = uuid.uuid4().hex
        merged.write.parquet(os.path.join(table, "data", folder))
        if _publish(spark, table, folder, number):
            return read_version(spark, table, number)
