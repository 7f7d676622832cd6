"""A Merkle tree over a dataset, with a proof for every row.

Rows are the leaves, ordered by id within a tree per group; the groups' roots
are the leaves of one more tree.  Every node is labelled with the interval of
leaf ranks that it covers.  An interval lies within its parent's, and what the
parent's interval has besides it is the sibling's, so a proof needs no links.

Trees are built in bands of levels: one task hashes the nodes above some thousand
neighbours, and only the top of each band goes on.  Proofs go the other way: the
steps above a band are joined to the nodes that its interval contains.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbook.session import cut_lineage

NODE = "tree string, n_leaves long, low long, high long, digest string"
PROOF = [T.StructField("proof", T.ArrayType(T.StringType())), T.StructField("subroot", T.StringType()),
         T.StructField("root", T.StringType())]
BEFORE, AFTER, ALONE = "<", ">", ""  # where the sibling of a proof's step stands


def value_code(value: Column) -> Column:
    """A value as text that no other value gives: ``-`` for null, otherwise the
    number of bytes, a colon and the value."""
    text = value.cast("string")
    return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def row_digest(*values: Column) -> Column:
    """The SHA-256 of a row's values."""
    return F.sha2(F.concat(*map(value_code, values)), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _ranked(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with their ``rank`` within the group, from 0, and the group's
    size ``n_leaves``.  A group may span any number of partitions."""
    placed = cut_lineage(cut_lineage(rows).repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                         .withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)  # the partition's number; row numbers are below
    runs = placed.groupBy(F.col(group).alias("in_group"), part.alias("part")).agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    own = Window.partitionBy("in_group")
    runs = runs.select("in_group", "part", F.sum("n").over(own).alias("n_leaves"),
                       (F.sum("n").over(own.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    same = F.col(group).eqNullSafe(F.col("in_group")) & (part == F.col("part"))
    return placed.join(runs, same).select(*rows.columns, "n_leaves", (F.col("at") + F.col("shift")).alias("low"))


def _band(nodes: pa.Table, band: int, depth: int) -> list[dict[tuple[int, int], str]]:
    """Digests by interval for all levels of a band over neighbouring nodes,
    lowest level first.  A tree's last levels may end within the band."""
    n_leaves = nodes["n_leaves"][0].as_py()
    width = 1 << band * depth
    lows, digests = nodes["low"].to_pylist(), nodes["digest"].to_pylist()
    level = {(low, min(low + width, n_leaves)): digest for low, digest in sorted(zip(lows, digests))}
    levels = [level]
    while width < n_leaves and len(levels) <= depth:
        above: dict[tuple[int, int], str] = {}
        for (low, high), digest in level.items():
            parent = _parent(low, width, n_leaves)
            above[parent] = above.get(parent, "") + digest
        level = {interval: _digest(both) for interval, both in above.items()}
        levels.append(level)
        width *= 2
    return levels


def _parent(low: int, width: int, n_leaves: int) -> tuple[int, int]:
    start = low - low % (2 * width)
    return start, min(start + 2 * width, n_leaves)


def _step(node: tuple[int, int], parent: tuple[int, int], level: dict[tuple[int, int], str]) -> str:
    """The sibling: the part of the parent's interval that the node leaves."""
    if parent[0] < node[0]:
        return BEFORE + level[parent[0], node[0]]
    if node[1] < parent[1]:
        return AFTER + level[node[1], parent[1]]
    return ALONE


def _in_bands(nodes: DataFrame, band: int, depth: int) -> GroupedData:
    return nodes.groupBy("tree", F.shiftright("low", (band + 1) * depth).alias("band"))


def _top_of(band: int, depth: int) -> Callable[[pa.Table], pa.Table]:
    """A function that returns the one node above neighbours in a band."""
    def top(nodes: pa.Table) -> pa.Table:
        ((low, high), digest), = _band(nodes, band, depth)[-1].items()
        return pa.table({"tree": nodes["tree"][:1], "n_leaves": nodes["n_leaves"][:1],
                         "low": [low], "high": [high], "digest": [digest]})

    return top


def _built(leaves: DataFrame, depth: int) -> list[DataFrame]:
    """The nodes at the foot of each band, and last the roots of all trees."""
    bands, largest = [leaves], leaves.agg(F.max("n_leaves")).first()[0] or 0
    while len(bands) < 2 or largest > 1 << (len(bands) - 1) * depth:
        band, feet = len(bands) - 1, bands[-1].select("tree", "n_leaves", "low", "high", "digest")
        bands.append(cut_lineage(_in_bands(feet, band, depth).applyInArrow(_top_of(band, depth), NODE)))
    return bands


def _attached(nodes: DataFrame, tops: DataFrame, band: int, depth: int) -> DataFrame:
    """``nodes`` with the steps within their band and then those of the node
    above it, whose interval contains theirs."""
    def attach(own: pa.Table, above: pa.Table) -> pa.Table:
        levels, n_leaves = _band(own, band, depth), own["n_leaves"][0].as_py()
        proofs = {top: above["proof"][0].as_py() for top in levels[-1]}
        for number in range(len(levels) - 2, -1, -1):
            inner = {}
            for node in levels[number]:
                parent = _parent(node[0], 1 << band * depth + number, n_leaves)
                inner[node] = [_step(node, parent, levels[number]), *proofs[parent]]
            proofs = inner
        found = [proofs[node] for node in zip(own["low"].to_pylist(), own["high"].to_pylist())]
        own = own.append_column("proof", pa.array(found, pa.list_(pa.string())))
        for name in ("subroot", "root"):
            own = own.append_column(name, pa.array([above[name][0].as_py()] * len(own), pa.string()))
        return own

    schema = T.StructType([*nodes.schema.fields, *PROOF])
    return _in_bands(nodes, band, depth).cogroup(_in_bands(tops, band, depth)).applyInArrow(attach, schema)


def _proved(bands: list[DataFrame], roots: DataFrame, depth: int) -> DataFrame:
    """The lowest of the bands with proofs, from the roots' own proofs."""
    for band in range(len(bands) - 1, -1, -1):
        roots = _attached(bands[band], roots.select("tree", "low", "proof", "subroot", "root"), band, depth)
    return roots


def build_manifest(leaves: DataFrame, group_col: str = "lang", id_col: str = "doc_id",
                   depth: int = 12) -> DataFrame:
    """``leaves`` (an id, a group, a ``leaf`` digest and any other columns) with
    ``subroot``, the root of its group's tree, ``root``, that of all groups'
    roots, and ``proof``: one step per level from the leaf to the root.

    Leaves stand in order of id, then digest; every two neighbours, or a last
    one alone, are hashed together until one node remains.  Groups stand in
    order of their value.  A null group comes first and a null id before all
    others; equal rows are leaves of their own; an empty table has no tree.
    One task hashes ``depth`` levels above up to 2**depth neighbours.  Columns named like an added one are replaced.
    """
    rest = F.struct(*[c for c in leaves.columns if c not in ("subroot", "root", "proof")])
    rows = leaves.select(F.col(group_col).alias("value"), F.col(id_col).alias("id"), F.col("leaf").alias("digest"),
                         rest.alias("row"))
    high = (F.col("low") + 1).alias("high")
    ranked = _ranked(rows, "value", "id", "digest")
    bands = _built(ranked.select(value_code(F.col("value")).alias("tree"), "n_leaves", "low", high, "digest", "value", "row"), depth)
    subroots = bands.pop().select("tree", "digest").join(bands[0].where("low = 0").select("tree", "value"), "tree")

    subroots = _ranked(subroots.withColumn("all", F.lit(0)), "all", "value")
    top_bands = _built(subroots.select(F.lit("").alias("tree"), "n_leaves", "low", high, "digest", F.col("tree").alias("group")), depth)
    root = top_bands.pop().select("tree", "low", F.array().cast("array<string>").alias("proof"),
                                  F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    proved = _proved(top_bands, root, depth).select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("low"), "proof",
                                             F.col("digest").alias("subroot"), "root")
    return _proved(bands, proved, depth).select("row.*", "subroot", "root", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the steps of its proof lead to."""
    def up(node: Column, step: Column) -> Column:
        digest = F.substring(step, 2, 64)
        return F.sha2(F.when(step.startswith(BEFORE), F.concat(digest, node)).otherwise(F.concat(node, digest)), 256)

    return F.aggregate(proof, leaf, up)


def proof_digest(proof: Column) -> Column:
    """The SHA-256 of a proof's sibling digests in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.substring(step, 2, 64)), ""), 256)
