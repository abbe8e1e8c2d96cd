"""Sharding by vector bin packing: bytes, tokens and rows balanced together.

Documents with equal texts are a group and go to one shard. Each group has a load in three
dimensions, as shares of the corpus. Groups are placed from the largest down, each in the
shard where the dot product of its load with the room left is highest.

The placing step works on a table of bounded size: small groups are bundled by a hash of
their text, and only groups above ``1 / (shards * GRAIN)`` of the corpus in some dimension
stand alone. A group that is larger than a shard can't stay together: its rows are divided
into ``SLICES`` slices by ``doc_id``, and each slice is placed by itself.

Defined results: a null text has no bytes and no tokens. Every row counts one byte more than
its text, so empty texts are balanced too. Repeated rows get slots of their own. An empty
table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.llm.common import stored

SHARDS = 8
BUNDLES = 4096
GRAIN = 16
SLICES = 64
WHITE_SPACE = " \t\n\v\f\r"


def word_estimate(text: Column) -> Column:
    """White-space characters and one more: a cheap stand-in for the number of tokens."""
    blanks = F.length(text) - F.length(F.translate(text, WHITE_SPACE, ""))
    return F.when(F.length(text) > 0, blanks + 1).otherwise(0).cast("bigint")


def place(loads: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item; ``loads`` has a row per item and sums to 1 in each column."""
    room = np.full((shards, loads.shape[1]), 1 / shards)
    out = np.empty(len(loads), dtype=np.int64)
    for item in np.argsort(-loads.max(axis=1), kind="stable"):
        out[item] = np.argmax(room @ loads[item])
        room[out[item]] -= loads[item]
    return out


def balance(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for each row; slots of a shard run from 0 without gaps."""
    text = F.col("text")
    rows = stored(
        docs.select(
            "doc_id",
            (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint").alias("size"),
            F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
            F.coalesce(word_estimate(text), F.lit(0)).alias("tokens"),
            F.xxhash64(text).alias("group"),
        ),
        "sharding",
    )
    sums = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")]
    total = rows.agg(*sums).first()
    total = {name: max(1, total[name] or 0) for name in ("size", "tokens", "rows")}
    share = F.greatest(*(F.col(name) / n for name, n in total.items()))
    large = rows.groupBy("group").agg(*sums).where(share > 1 / (shards * GRAIN))
    # Each dimension adds up to 1, so fewer than 3 * shards * GRAIN groups are that large.
    large = large.select("group", (share > 1 / shards).alias("divided")).toArrow().to_pylist()
    alone = docs.sparkSession.createDataFrame([(x["group"],) for x in large], "alone bigint")
    slice_ = F.when(F.col("alone").isNotNull(), F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(SLICES))).otherwise(0)
    dealt = rows.join(F.broadcast(alone), F.col("group") == F.col("alone"), "left").select(
        "doc_id", "size", "text_crc32", "tokens",
        F.coalesce("alone", F.pmod(F.col("group"), F.lit(BUNDLES))).alias("item"),
        F.col("alone").isNotNull().alias("large"),
        slice_.cast("int").alias("slice"),
    )
    # At most BUNDLES rows, and SLICES for each large group.
    part = ["large", "item", "slice"]
    parts = dealt.groupBy(*part).agg(*sums).toArrow().to_pandas().sort_values(part).reset_index(drop=True)
    divided = {x["group"] for x in large if x["divided"]}
    apart = parts["large"] & parts["item"].isin(divided)
    parts["placed_as"] = parts["slice"].where(apart, -1)
    items = parts.groupby(["large", "item", "placed_as"], sort=True)[list(total)].sum()
    items["shard"] = place(items.to_numpy(dtype=np.float64) / np.array(list(total.values())), shards)
    parts = parts.join(items["shard"], on=["large", "item", "placed_as"])
    parts["before"] = parts.groupby("shard")["rows"].cumsum() - parts["rows"]
    where = docs.sparkSession.createDataFrame(
        list(parts[[*part, "shard", "before"]].itertuples(index=False, name=None)),
        "large boolean, item bigint, slice int, shard int, before bigint",
    )
    order = Window.partitionBy(*part).orderBy("doc_id", "text_crc32", "size")
    numbered = dealt.withColumn("nth", F.row_number().over(order) - 1)
    return numbered.join(F.broadcast(where), part).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("nth")).alias("slot")
    )
