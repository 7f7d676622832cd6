"""Delimited (CSV) exports: typed reads in legacy Korean or UTF-8 encodings,
and UTF-8 writes with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Charsets Spark's CSV source accepts without the legacy Java charset switch.
STANDARD_CHARSETS = ("iso-8859-1", "us-ascii", "utf-16", "utf-16be", "utf-16le", "utf-32", "utf-8")

BYTE_ORDER_MARK = "﻿"


def _writer_options(encoding: str) -> dict[str, str]:
    # Keep surrounding blanks of text values: they are part of the data.
    return {
        "header": "true",
        "encoding": encoding,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def allow_charset(spark: SparkSession, encoding: str) -> None:
    """Legacy charsets such as EUC-KR or CP949 need ``spark.sql.legacy.javaCharsets``."""
    if encoding.lower() not in STANDARD_CHARSETS:
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read header CSV files with a declared schema.

    ``encoding`` may be ``UTF-8`` (a leading byte-order mark is dropped) or a
    legacy charset such as ``EUC-KR``/``CP949``.  Both are ASCII-compatible,
    so files are still split by line and read in parallel.  Values that do not
    fit the schema become null rather than failing the read.
    """
    allow_charset(spark, encoding)
    reader = (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("encoding", encoding)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if encoding.lower().startswith(("utf-16", "utf-32")):
        reader = reader.option("multiLine", True)
    df = reader.csv(path)
    first = df.columns[0]
    if first.startswith(BYTE_ORDER_MARK):
        df = df.withColumnRenamed(first, first.lstrip(BYTE_ORDER_MARK))
    return df


def write_delimited(df: DataFrame, path: str, encoding: str = "UTF-8", byte_order_mark: bool = False) -> str:
    """Write ``df`` as CSV with a header and no index column.

    Output is a folder of part files (one per task) so the write stays
    parallel.  ``byte_order_mark`` puts a UTF-8 mark in front of each part's
    header line, for spreadsheet tools that expect one.
    """
    allow_charset(df.sparkSession, encoding)
    out = df
    if byte_order_mark:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BYTE_ORDER_MARK + first)
    writer = out.write.mode("errorifexists")
    for key, value in _writer_options(encoding).items():
        writer = writer.option(key, value)
    writer.csv(path)
    return path
