"""How far the audiences of the shop's channels overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.exprs import ratio
from shoplytics.operators.sessions import channel_group

OTHER = "other"


def audience_overlap(sessions: DataFrame, size_bits: int = 16) -> DataFrame:
    """Visitors that each two channels have in common, over all sessions.

    -> channel, other_channel, visitors, other_visitors, shared_visitors,
       shared_share (of the smaller audience)

    Each channel's visitors are kept as a theta sketch of at most 2^size_bits
    hashes. Sketches are folded where the sessions are read and can be intersected
    afterwards, so no visitor is shuffled and channels are never joined. Audiences
    that fit in a sketch are counted exactly; in larger ones, the number of shared
    visitors is off by about 1 / sqrt(2^size_bits) of both audiences together.
    """
    audience = sessions.groupBy(F.coalesce(channel_group(), F.lit(OTHER)).alias("channel")).agg(
        F.theta_sketch_agg("user_id", size_bits).alias("visitors")
    )
    # One row per channel is left, so all of them fit in one array.
    pairs = audience.agg(F.array_sort(F.collect_list(F.struct("channel", "visitors"))).alias("all")).select(
        F.explode(F.flatten(F.transform("all", lambda a, i: F.transform(F.slice("all", i + 2, F.size("all")), lambda b: F.struct(a.alias("a"), b.alias("b")))))).alias("pair")
    )
    size = F.theta_sketch_estimate
    out = pairs.select(
        F.col("pair.a.channel").alias("channel"),
        F.col("pair.b.channel").alias("other_channel"),
        size("pair.a.visitors").alias("visitors"),
        size("pair.b.visitors").alias("other_visitors"),
        size(F.theta_intersection("pair.a.visitors", "pair.b.visitors")).alias("shared_visitors"),
    )
    return out.withColumn("shared_share", ratio("shared_visitors", F.least("visitors", "other_visitors")))
