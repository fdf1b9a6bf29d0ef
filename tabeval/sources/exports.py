"""Exports for people without Spark: CSV and JSON files that are read back and compared with the table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# With these, null and empty text stay apart (nothing against ""), and quotes, commas, line breaks and blanks survive.
CSV = {"header": True, "escape": '"', "emptyValue": '""', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
FORMATS = {
    # Spark reads a missing value as the text "nullValue", then takes that text for null: it must be none that is exported.
    "csv": (CSV, CSV | {"emptyValue": "", "nullValue": "\0", "multiLine": True, "enforceSchema": False}),
    "json": ({"ignoreNullFields": False}, {}),
}


class ExportError(RuntimeError):
    """An exported file doesn't hold what its table holds."""


def _digest(df: DataFrame) -> tuple:
    """The number of rows and a checksum of all values that doesn't depend on the order of rows."""
    row = F.xxhash64(*(F.struct(F.col(f"`{c}`").isNull(), F.col(f"`{c}`")) for c in df.columns))
    return tuple(df.agg(F.count("*"), F.sum(row.cast("decimal(38,0)"))).first())


def export(df: DataFrame, folder: str, formats: tuple[str, ...] = ("csv", "json")) -> dict[str, DataFrame]:
    """Write ``df`` to ``folder``/FORMAT in each format and return what the files give when read back.

    CSV files have a header. Columns must be plain values, as CSV has no others. A file that
    doesn't return every value as it was is an error. ``df`` is computed once per format and
    should be a written table.
    """
    back, want = {}, _digest(df)
    for name in formats:
        to_write, to_read = FORMATS[name]
        path = os.path.join(folder, name)
        df.write.format(name).options(**to_write).save(path)
        back[name] = df.sparkSession.read.schema(df.schema).format(name).options(**to_read).load(path)
        if _digest(back[name]) != want:
            raise ExportError(f"{path} doesn't return the table that was written to it")
    return back
