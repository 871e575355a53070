"""Joining texts with small decision tables without moving the texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows up to which a table of ids and short lists is broadcast: about 100 MB at most.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, which should be a written table, marked for broadcast unless it has more than ``rows`` rows."""
    return F.broadcast(df) if df.count() <= rows else df
