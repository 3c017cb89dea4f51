"""Join helpers with an explicit size check before broadcasting.

A dimension is first materialised once (a reliable checkpoint in the shared
folder, so it is neither recomputed for the check and the join nor lost with
an executor), then measured in bytes. Within the bound it is broadcast; beyond
it the join stays a shuffle join, where adaptive execution can still convert
it at run time or split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.session import materialise

# Largest dimension, in bytes of its rows as text, that is shipped whole to every executor.
BROADCAST_MAX_BYTES = 64 << 20


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when the rows of ``df``, nested values included, take at most ``max_bytes``."""
    size = df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size or 0) <= max_bytes


def sized_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` materialised, with a broadcast hint when its size is within the bound."""
    df = materialise(df)
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "inner",
                   max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Join a large fact table to a dimension, broadcasting the dimension when small."""
    return fact.join(sized_broadcast(dim, max_bytes), on, how)
