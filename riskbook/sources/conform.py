"""Conform a landed table to a target layout: header names lose their spaces,
listed columns are dropped when present, and the result is projected (and
cast) to the target columns in order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def conform_columns(df: DataFrame, columns: dict[str, str | None], drop: tuple[str, ...] = ()) -> DataFrame:
    """Rename every column to its name without spaces, drop ``drop`` columns
    that exist (absent ones are ignored), then select ``columns`` in order,
    casting where a type is given.  A target column that is missing raises."""
    renamed = df.toDF(*[c.replace(" ", "") for c in df.columns])
    present = [c for c in drop if c in renamed.columns]
    trimmed = renamed.drop(*present)
    missing = [c for c in columns if c not in trimmed.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return trimmed.select(*[F.col(c).cast(t).alias(c) if t else F.col(c) for c, t in columns.items()])
