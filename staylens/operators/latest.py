"""Last write wins: one row per key, the one with the highest topic position.

The position (partition, offset) is packed into one DECIMAL(38,0),
``partition * 10**19 + offset``, which orders exactly like the pair (offsets
are below 2**63 < 10**19).  Each value is then taken with ``max_by`` over that
key.  The packed key is fixed-width, so for numeric values Spark runs a hash
aggregate with map-side partial aggregation: a key that is re-sent many
times, or a hot key holding a large share of all rows, collapses before the
shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITION = ("partition", "offset")

_SHIFT = 10**19
_KEY_TYPE = "decimal(38,0)"


def position_key(partition: Column | str = "partition", offset: Column | str = "offset") -> Column:
    """One orderable number for a topic position (partition first, then offset)."""
    p = F.col(partition) if isinstance(partition, str) else partition
    o = F.col(offset) if isinstance(offset, str) else offset
    return (p.cast("decimal(10,0)") * _shift() + o.cast("decimal(20,0)")).cast(_KEY_TYPE)


def _shift() -> Column:
    return F.lit(str(_SHIFT)).cast("decimal(20,0)")


def latest_by_position(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    order: Sequence[str] = POSITION,
    keep_order: bool = False,
) -> DataFrame:
    """Keep, per ``keys``, the ``values`` of the row with the greatest position.

    Positions must identify a row within a key (exact copies aside).  With
    ``keep_order`` the winning ``partition`` and ``offset`` are returned too.
    """
    if tuple(order) != POSITION:
        packed = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])).alias("_w")
        out = [F.col(f"_w.{c}").alias(c) for c in (list(order) if keep_order else []) + list(values)]
        return df.groupBy(*keys).agg(packed).select(*keys, *out)
    pos = position_key()
    g = df.groupBy(*keys).agg(
        F.max(pos).alias("_pos"),
        *[F.max_by(F.col(v), pos).alias(v) for v in values],
    )
    order_cols = []
    if keep_order:
        shift = _shift()
        order_cols = [
            F.floor(F.col("_pos") / shift).cast("int").alias("partition"),
            F.pmod(F.col("_pos"), shift).cast("bigint").alias("offset"),
        ]
    return g.select(*keys, *order_cols, *values)


def merge_latest(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    order: Sequence[str] = POSITION,
) -> DataFrame:
    """Upsert ``incoming`` into ``stored`` by key, the greater position winning.

    Both sides carry ``keys``, ``order`` and ``values``.  The merge is
    associative, commutative and idempotent: merging batches in any grouping,
    or replaying a batch, gives the same table as one full rebuild.
    """
    cols = [*keys, *order, *values]
    both = stored.select(*cols).unionByName(incoming.select(*cols))
    return latest_by_position(both, keys, values, order, keep_order=True).select(*cols)
