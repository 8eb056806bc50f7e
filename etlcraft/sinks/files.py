"""CSV writers."""

from __future__ import annotations

from pyspark.sql import DataFrame

BOM = "﻿"

# Options that make Spark's CSV match the spreadsheet dialect: quotes are
# doubled rather than backslash-escaped, outer spaces are kept, a null is an
# empty field and an empty string is a quoted empty field.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}


def with_bom_header(df: DataFrame) -> DataFrame:
    """Prefix the first column name with a byte-order mark.

    Spark writes the header line first in each file, so every part file then
    starts with the mark that spreadsheet tools look for.
    """
    first = df.columns[0]
    return df.withColumnRenamed(first, BOM + first)


def write_csv(df: DataFrame, uri: str, mode: str = "overwrite", bom: bool = False, partition_by: list[str] | None = None,
              **options: str) -> None:
    """Write a header CSV (a directory of part files) to ``uri``."""
    out = with_bom_header(df) if bom else df
    writer = out.write.mode(mode).options(**{**CSV_WRITE_OPTIONS, **options})
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(uri)
