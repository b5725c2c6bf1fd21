"""The hotel catalogue: last valid version per hotel id, and its history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.decode import HOTEL_FIELDS, decode_hotels
from staylens.operators.latest import latest_by_position, position_key
from staylens.operators.ordering import with_global_index

ATTRIBUTES = HOTEL_FIELDS[1:]


def valid_hotels(messages: DataFrame, literal: bool = False) -> DataFrame:
    """Decoded hotel messages that passed every check."""
    return decode_hotels(messages, literal).where("is_valid")


def hotel_catalogue(messages: DataFrame, literal: bool = False, keep_position: bool = False) -> DataFrame:
    """One row per hotel id: the valid message with the highest position."""
    return latest_by_position(valid_hotels(messages, literal), ["id"], ATTRIBUTES, keep_order=keep_position)


def catalogue_history(messages: DataFrame) -> DataFrame:
    """Every version of every hotel with its validity interval.

    Messages of one id are ordered by (partition, offset); a message starts a
    new version unless all attributes equal the previous message's.  A
    version is valid from its first message's timestamp to the next
    version's; timestamps may go backwards, the order follows offsets.

    No step groups a whole hotel into one task: messages get a global index
    in (id, position) order, the previous message is an equi-join on
    ``index - 1``, versions get a second global index, and the next version
    is a join on ``index + 1``.  A hotel re-sent in a large share of all
    messages is spread over many sorted partitions.
    """
    spark = messages.sparkSession
    attrs = F.struct(*ATTRIBUTES)
    v = valid_hotels(messages).select("id", position_key().alias("pos"), "timestamp", attrs.alias("attrs"))
    indexed = with_global_index(spark, v, [F.col("id"), F.col("pos")], name="i")
    prev = indexed.select((F.col("i") + 1).alias("i"), F.col("id").alias("p_id"), F.col("attrs").alias("p_attrs"))
    is_start = F.col("p_id").isNull() | (F.col("p_id") != F.col("id")) | ~F.col("p_attrs").eqNullSafe(F.col("attrs"))
    starts = indexed.join(prev, "i", "left").where(is_start).select("id", "pos", "timestamp", "attrs")
    versions = with_global_index(spark, starts, [F.col("id"), F.col("pos")], name="s")
    # The first version of an id has the smallest index among its versions:
    # a per-id minimum, partially aggregated before the shuffle.
    first = versions.groupBy("id").agg(F.min("s").alias("first_s"))
    nxt = versions.select((F.col("s") - 1).alias("s"), F.col("id").alias("n_id"), F.col("timestamp").alias("n_ts"))
    out = versions.join(first, "id").join(nxt, "s", "left")
    valid_to = F.when(F.col("n_id") == F.col("id"), F.col("n_ts"))
    return out.select(
        "id",
        (F.col("s") - F.col("first_s") + 1).cast("int").alias("version"),
        *[F.col("attrs")[a].alias(a) for a in ATTRIBUTES],
        F.col("timestamp").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )
