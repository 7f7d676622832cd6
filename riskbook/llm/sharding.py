"""Shards of nearly equal size by histogram sort.

Rows are ordered by a hash of their text, then by a hash of their number, so
equal texts lie side by side and any group of them can still be cut.  Each pass
counts exact bytes in equal ranges of this key around every shard border that
is still too coarse and narrows it to one of 256 parts, until the borders are
within the tolerance.  Only these counts reach Spark's driver, and the rows
move once, to their final place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskbook.session import cut_lineage

BITS = 8  # by which a pass narrows a border
ROW_BITS = 32  # of the key that tell rows of equal text apart
RUN_BYTES = 64 << 20  # about what one sorted run holds


def _borders(sizes: DataFrame, shards: int, total: int, tolerance: float, whole: float) -> list[int]:
    """The smallest keys of the shards 1, 2, ..., in order."""
    goals = {s: (total * s // shards, 0, None) for s in range(1, shards)}  # bytes wanted, bytes below the cell, cell
    done: dict[int, int] = {}
    for shift in range(64 - BITS, -1, -BITS):
        cell = F.shiftright("key", shift)
        rows = sizes
        if open_cells := {c for _, _, c in goals.values() if c is not None}:
            rows = sizes.where(F.shiftright("key", shift + BITS).isin(sorted(open_cells)))
        counted = sorted(tuple(r) for r in rows.groupBy(cell.alias("c")).agg(F.sum("size")).collect())
        for shard, (goal, below, parent) in list(goals.items()):
            for c, held in counted:
                if parent is not None and c >> BITS != parent:
                    continue
                if below + held >= goal:
                    if held <= (whole if shift == ROW_BITS else tolerance) or not shift:
                        nearer_end = goal - below > below + held - goal
                        done[shard] = (c + nearer_end) << shift
                        del goals[shard]
                    else:
                        goals[shard] = (goal, below, c)
                    break
                below += held
        if not goals:
            break
    return [done[s] for s in sorted(done)]


def assign_shards(docs: DataFrame, shards: int = 16, text_col: str = "text", tolerance: float = 0.001,
                  whole: float = 0.02, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with size, shard and slot, or only its columns ``keep`` with them.

    ``size`` is the text's UTF-8 length plus 1 (null text: 1).  Shards hold
    nearly equal sums of sizes: a border misses its place by at most
    ``tolerance`` of a shard's share, by one row, or by a group of equal texts
    that holds at most ``whole`` of a share.  Such groups stay in one shard;
    larger ones are cut where a border needs it, even if their rows are equal in
    every column.  ``slot`` numbers a shard's rows from 0 without gaps.  Null
    texts form a group; columns named size, shard or slot are replaced; an empty
    table stays empty.
    """
    row = F.xxhash64(F.monotonically_increasing_id())
    key = F.xxhash64(text_col).bitwiseAND(F.lit(-1 << ROW_BITS)).bitwiseOR(row.bitwiseAND(F.lit((1 << ROW_BITS) - 1)))
    size = (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long")
    kept = [c for c in keep or docs.columns if c not in ("size", "shard", "slot")]
    # Row numbers may differ when a lost task runs again, so they are stored before anything rests on them.
    rows = cut_lineage(docs.select(*kept, size.alias("size"), key.alias("_key")))
    total = rows.agg(F.sum("size")).first()[0] or 0
    share = total / shards
    borders = _borders(rows.select(F.col("_key").alias("key"), "size"), shards, total, share * tolerance, share * whole) if total else []
    above = (F.when(F.col("_key") >= F.lit(b), 1).otherwise(0) for b in borders if b < 2**63)
    # Runs mix all texts of a shard, so a large group of equal ones spreads over them.
    runs = min(2**20, max(256, 4 * total // RUN_BYTES)) // shards + 1
    placed = rows.withColumns({"_shard": reduce(lambda a, b: a + b, above, F.lit(0)), "_run": F.pmod("_key", F.lit(runs))})
    starts = (  # at most 2**20 rows and one per shard, whatever the input's size
        placed.groupBy("_shard", "_run").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("_start", F.sum("n").over(Window.partitionBy("_shard").orderBy("_run")) - F.col("n")).drop("n")
    )
    return (
        placed.withColumn("_row", F.row_number().over(Window.partitionBy("_shard", "_run").orderBy("_key")))
        .join(F.broadcast(starts), ["_shard", "_run"])
        .select(*kept, "size", F.col("_shard").alias("shard"), (F.col("_start") + F.col("_row") - 1).alias("slot"))
    )


def document_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Where each document goes, and a checksum of its text, without the text."""
    rows = docs.select("doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return assign_shards(rows, shards, keep=["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
