"""Repeated lines across documents, reported as one keep bitmap per document.

Only hashes of lines travel: they are range-partitioned, each range is sorted
by line, document and position, and a pass along it tells which document shows
a line first.  What comes back is not text but a run-length coded bitmap of the
lines that a document keeps.  A line that very many documents share would fill
a range alone; such lines are pre-aggregated instead and their first document
is sent to the rows.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskbook.session import cut_lineage

WHITE_SPACE = " \t\n\x0b\x0c\r"
TRACKED_PER_PARTITION = 16  # frequent lines followed by the sketch


def _lower_ascii(text: Column) -> Column:
    """A-Z in lower case; other letters stay, which ``lower`` would change."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _hashed_lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """Hash (96 bits), document and position of every line that is long enough."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Values of the whole text come first; beside posexplode they would be computed for every line.
    texts = docs.select(F.col(id_col).alias("doc"), _text_key(F.col(text_col)).alias("text_key"),
                        F.split(text, "\n").alias("lines")).withColumn("n_lines", F.size("lines"))
    lines = texts.select("doc", "text_key", "n_lines", F.posexplode("lines").alias("position", "line"))
    key = F.trim(_lower_ascii(F.col("line")), F.lit(WHITE_SPACE))
    return lines.where(F.char_length(F.trim("line", F.lit(WHITE_SPACE))) >= min_chars).select(
        F.xxhash64(key).alias("h1"), F.hash(key).alias("h2"), "doc", "text_key", "n_lines", "position")


def _frequent(lines: DataFrame) -> list[int]:
    """Hashes that hold more than a quarter of a partition's fair share of all
    lines; there are at most four times as many as partitions."""
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tracked = TRACKED_PER_PARTITION * max(partitions, 64)
    top = F.expr(f"approx_top_k(h1, {4 * partitions}, {tracked})")
    found, total = lines.agg(top.alias("top"), F.count(F.lit(1)).alias("n")).first()
    return [line["item"] for line in found or [] if line["count"] * 4 * partitions > total]


def line_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10) -> DataFrame:
    """The lines that stay when each line is kept in one document only.

    Lines are equal if they are so without white space at their ends and with
    A-Z in lower case.  A line of at least ``min_chars`` code points that two or
    more documents hold stays, as often as it stands there, in the document
    with the smallest id, and falls away in all others.

    Returns, for each document that loses a line, its id, ``text_key`` (a hash
    of the text), ``n_lines``, ``n_dropped`` and ``keep``: the runs (start,
    length) of kept lines, counted from 0.  Documents without a row keep all.
    A null text is empty; a null id comes before all others; rows with the same
    id are one document, and equal rows share a bitmap; an empty table gives
    none.
    """
    lines = cut_lineage(_hashed_lines(docs, id_col, text_col, min_chars))
    frequent = F.col("h1").isin(_frequent(lines))
    in_order = Window.partitionBy("h1", "h2").orderBy("doc", "position")
    ranged = lines.where(~frequent).repartitionByRange("h1", "h2").withColumn("first", F.first("doc").over(in_order))
    first_docs = lines.where(frequent).groupBy("h1", "h2").agg(F.min(F.struct("doc")).alias("first"))
    shared = lines.where(frequent).join(F.broadcast(first_docs), ["h1", "h2"]).withColumn("first", F.col("first.doc"))
    dropped = ranged.unionByName(shared).where(~F.col("doc").eqNullSafe(F.col("first")))
    positions = dropped.groupBy("doc", "text_key", "n_lines").agg(F.sort_array(F.collect_set("position")).alias("gone"))
    borders = F.concat(F.array(F.lit(-1)), "gone", F.array("n_lines"))
    runs = F.transform(F.sequence(F.lit(1), F.size("gone") + 1), lambda i: F.struct(
        (F.get("borders", i - 1) + 1).alias("start"),
        (F.get("borders", i) - F.get("borders", i - 1) - 1).alias("length")))
    return positions.withColumn("borders", borders).select(
        F.col("doc").alias(id_col), "text_key", "n_lines", F.size("gone").alias("n_dropped"),
        F.filter(runs, lambda run: run["length"] > 0).alias("keep"))


def keep_lines(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the kept lines in their text, plus ``n_lines`` and
    ``n_dropped`` (columns of these names are replaced).  A null text becomes
    an empty one, which has one empty line."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    kept = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    marks = bitmaps.select(F.col(id_col).alias("_id"), F.col("text_key").alias("_text_key"), "n_dropped", "keep")
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (_text_key(F.col(text_col)) == F.col("_text_key"))
    lines = F.split(text, "\n")
    runs = F.flatten(F.transform("keep", lambda run: F.slice(lines, run["start"] + 1, run["length"])))
    return docs.select(*kept).join(marks, same, "left").select(
        *[F.when(F.col("keep").isNull(), text).otherwise(F.array_join(runs, "\n")).alias(c) if c == text_col else c
          for c in kept],
        F.size(lines).alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"))
