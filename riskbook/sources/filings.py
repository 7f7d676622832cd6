"""Landed filing-system payloads: the company registry and annual statements.

Statement responses are JSON documents ``{status, message, list: [...]}``, one
per (corp_code, bsns_year) request; a request may have landed more than once,
and only its latest fetch counts.  Parsing is a ``from_json`` with a declared
schema, so it runs in the JVM inside the scan's tasks.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbook.functions.numeric import parse_decimal_text
from riskbook.functions.text import pad_code, strip_ws

LINE_FIELDS = ("rcept_no", "sj_div", "account_id", "account_nm", "thstrm_amount", "frmtrm_amount", "ord")

FILING_SCHEMA = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField(
            "list",
            T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in LINE_FIELDS])),
        ),
    ]
)

AMOUNT_TYPE = "decimal(38,4)"


def company_registry(registry: DataFrame) -> DataFrame:
    """Listed firms of the registry with six-character stock codes.

    Blank or null codes (unlisted firms) are dropped before padding; codes are
    trimmed and left-padded with zeros when shorter than six characters.
    """
    code = strip_ws(F.col("stock_code"))
    return (
        registry.where(code.isNotNull() & (code != ""))
        .select(
            "corp_code",
            "corp_name",
            pad_code(code).alias("stock_code"),
            F.try_to_date(F.col("modify_date"), "yyyyMMdd").alias("modify_date"),
        )
    )


def latest_payloads(payloads: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the latest fetch (fetched_at, then payload_id) per request key.

    The winner is found by an aggregate over the key columns only, so large
    bodies are not sorted; they are shuffled once by the semi-join.
    """
    winners = payloads.groupBy(*keys).agg(
        F.max_by("payload_id", F.struct("fetched_at", "payload_id")).alias("payload_id")
    )
    return payloads.join(winners.select("payload_id"), "payload_id", "left_semi")


def parsed_filings(payloads: DataFrame) -> DataFrame:
    """Latest payload per (corp_code, bsns_year) with its parsed document."""
    latest = latest_payloads(payloads, ["corp_code", "bsns_year"])
    return latest.withColumn("doc", F.from_json("body", FILING_SCHEMA))


def filing_lines(parsed: DataFrame) -> DataFrame:
    """One row per statement line item of successful (status '000') responses;
    line_no is the 0-based position in the response list."""
    ok = parsed.where(F.col("doc.status") == "000")
    items = ok.select("corp_code", "bsns_year", F.posexplode("doc.list").alias("line_no", "item"))
    return items.select(
        "corp_code",
        F.col("bsns_year").cast("int").alias("bsns_year"),
        F.col("line_no").cast("int").alias("line_no"),
        F.col("item.sj_div").alias("sj_div"),
        F.col("item.account_id").alias("account_id"),
        F.col("item.account_nm").alias("account_nm"),
        parse_decimal_text(F.col("item.thstrm_amount")).cast(AMOUNT_TYPE).alias("thstrm_amount"),
        parse_decimal_text(F.col("item.frmtrm_amount")).cast(AMOUNT_TYPE).alias("frmtrm_amount"),
    )


def filing_errors(parsed: DataFrame) -> DataFrame:
    """Firm-years whose latest response is not a success; an unparsable body
    has null status and message.  An empty successful list is not an error."""
    bad = F.col("doc.status").isNull() | (F.col("doc.status") != "000")
    return parsed.where(bad).select(
        "corp_code",
        F.col("bsns_year").cast("int").alias("bsns_year"),
        F.col("doc.status").alias("status"),
        F.col("doc.message").alias("message"),
        F.col("fs_div").alias("fs_div_requested"),
    )


def filing_failures(payloads: DataFrame) -> DataFrame:
    """Every failing filing payload (not only the latest per request), with
    whether a later fetch of the same request exists."""
    doc = F.from_json("body", FILING_SCHEMA)
    w = Window.partitionBy("corp_code", "bsns_year")
    latest = F.max(F.struct("fetched_at", "payload_id")).over(w)
    df = payloads.select("payload_id", "corp_code", "bsns_year", "fetched_at", doc.alias("doc"))
    return (
        df.withColumn("_latest", latest)
        .where(F.col("doc.status").isNull() | (F.col("doc.status") != "000"))
        .select(
            F.lit("filing_payloads").alias("source_table"),
            "payload_id",
            F.concat_ws("/", "corp_code", F.col("bsns_year").cast("string")).alias("entity"),
            (F.col("_latest") != F.struct("fetched_at", "payload_id")).alias("superseded"),
            F.when(F.col("doc.status").isNull(), F.lit("unparsable body"))
            .otherwise(F.concat(F.lit("status "), F.col("doc.status"), F.lit(": "), F.coalesce(F.col("doc.message"), F.lit(""))))
            .alias("reason"),
        )
    )


REGISTRY_FIELDS = ("corp_code", "corp_name", "stock_code", "modify_date")


def registry_from_xml(spark, path: str) -> DataFrame:
    """Registry rows from unzipped XML exports: one row per ``<list>`` element,
    the four fields kept as text (codes keep their leading zeros)."""
    schema = T.StructType([T.StructField(f, T.StringType()) for f in REGISTRY_FIELDS])
    return spark.read.schema(schema).option("rowTag", "list").xml(path)


def _archive_entries(content: bytes) -> list[dict[str, str | None]]:
    """The firms in the first member of an archive.  Raises ValueError if the
    content is no such archive."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive, archive.open(archive.namelist()[0]) as member:
            return [{f: entry.findtext(f) for f in REGISTRY_FIELDS} for entry in ElementTree.parse(member).getroot().iter("list")]
    except (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, IndexError, EOFError, NotImplementedError) as error:
        raise ValueError(f"no zipped registry: {error}") from None


def unpack_archives(archives: DataFrame) -> DataFrame:
    """One row per firm of every registry archive (``archive_id`` and the zipped
    XML as ``content``), in document order; an archive that cannot be read gives
    one row with the ``reason`` instead.  An archive cannot be split, so each
    one is read by one task."""
    key = archives.schema["archive_id"].dataType.simpleString()
    schema = f"archive_id {key}, position int, reason string, " + ", ".join(f"{f} string" for f in REGISTRY_FIELDS)

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive_id, content in zip(batch["archive_id"], batch["content"]):
                try:
                    entries, reason = _archive_entries(bytes(content or b"")), None
                except ValueError as error:
                    entries, reason = [{}], str(error)
                out = pd.DataFrame(entries, columns=REGISTRY_FIELDS, dtype=object)
                yield out.assign(archive_id=archive_id, position=range(len(out)), reason=reason)

    return archives.select("archive_id", "content").mapInPandas(unpack, schema)


def registry_from_zip(spark: SparkSession, path: str) -> DataFrame:
    """Registry rows from files of zipped XML exports; unreadable ones give none."""
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("archive_id"), "content")
    return unpack_archives(files).where("reason is null").select(*REGISTRY_FIELDS)


def latest_entries(entries: DataFrame) -> DataFrame:
    """Per firm, the entry of the archive fetched last, and there the last one."""
    best = entries.where("corp_code is not null").groupBy("corp_code").agg(
        F.max_by(F.struct("corp_name", "stock_code", "modify_date"), F.struct("fetched_at", "archive_id", "position")).alias("e"))
    return best.select("corp_code", "e.*")
