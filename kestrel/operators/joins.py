"""Joins against small sides whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in bytes of its rows written out as JSON, that is broadcast to every executor.
BROADCAST_BYTES = 256 << 20


def checked_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark `df` for broadcast when its rows are within `max_bytes`, measured in one pass.

    Meant for sides that describe models or features. Beyond the bound the plain
    DataFrame is returned: such a side has very many keys, so a shuffle join
    spreads, and adaptive execution splits a key that is still hot.
    """
    size = df.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
