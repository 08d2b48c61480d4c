"""Predictive analyses: conversion propensity, weekly traffic forecast, refund
risk, and Markov-chain channel attribution.

Models are Spark ML pipelines (distributed training on DataFrames); the
forecast and attribution are joins and aggregates over weekly or per-visitor
rows, so all of them scale with the tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.exprs import ts, week_start_monday
from shoplytics.functions.sequences import next_in_group
from shoplytics.operators.quality import normalise_url
from shoplytics.operators.sessions import SEARCH_REFERERS, SID, channel_group, session_landing_page, session_orders
from shoplytics.operators.visitors import normalised_phrase

NO_GROUP = "(none)"
#: Features that pages, devices and times are hashed to, and as many for search words.
HASHED = 4096


def _logistic(categorical: Sequence[str], numeric: Sequence[str], label: str = "label") -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in categorical], outputCols=[f"{c}_vec" for c in categorical], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in categorical] + list(numeric), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.001)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def session_features(sessions: DataFrame, arrivals: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Features known when a session starts: channel, device, landing page, search words, load time, time, repeat status."""
    s = sessions.select(SID, "created_at", "device_type", "is_repeat_session", channel_group(SEARCH_REFERERS).alias("channel"))
    out = s.join(session_landing_page(pageviews), SID, "left").join(arrivals, SID, "left")
    named = {
        "device": F.col("device_type"),
        "channel": F.col("channel"),
        "landing": normalise_url(F.col("landing_page")),
        # Half octaves, so that times far out of range share a few steps of their own.
        "load": F.round(2 * F.log2(F.greatest("load_ms", F.lit(1)))).cast("int").cast("string"),
        "hour": F.hour("created_at").cast("string"),
        "weekday": F.weekday("created_at").cast("string"),
    }
    return out.select(
        SID,
        "created_at",
        *[F.coalesce(value, F.lit(NO_GROUP)).alias(name) for name, value in named.items()],
        F.split(F.coalesce(normalised_phrase(F.col("search_phrase")), F.lit(NO_GROUP)), " ").alias("words"),
        F.coalesce("is_repeat_session", F.lit(0)).cast("double").alias("repeat"),
        (F.months_between(F.col("created_at"), ts("2012-01-01")) / F.lit(12.0)).alias("years"),
    )


def conversion_propensity_model(
    sessions: DataFrame, arrivals: DataFrame, pageviews: DataFrame, orders: DataFrame, split_at: str = "2014-09-01"
) -> DataFrame:
    """Probability that a session orders, trained before `split_at`, scored from it on.

    -> website_session_id, probability. Logistic regression on what is known as
    the visit starts, with a linear time trend (conversion drifts as the site
    changes). Pages and search words are hashed to a fixed number of features, so
    the model doesn't grow with what visitors type.
    """
    feats = session_features(sessions, arrivals, pageviews)
    buyers = session_orders(orders).select(SID, F.lit(1.0).alias("label"))
    data = feats.join(buyers, SID, "left").withColumn("label", F.coalesce("label", F.lit(0.0)))
    model = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="word_features", numFeatures=HASHED, binary=True),
        FeatureHasher(inputCols=["device", "channel", "landing", "load", "hour", "weekday"], outputCol="visit_features", numFeatures=HASHED),
        VectorAssembler(inputCols=["word_features", "visit_features", "repeat", "years"], outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.005),
    ]).fit(data.filter(F.col("created_at") < ts(split_at)))
    scored = model.transform(data.filter(F.col("created_at") >= ts(split_at)))
    return scored.select(SID, vector_to_array("probability")[1].alias("probability"))


def weekly_group_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions per Monday week and channel group -> week_start, channel_group, sessions."""
    return sessions.groupBy(
        week_start_monday("created_at").alias("week_start"), channel_group(SEARCH_REFERERS).alias("channel_group")
    ).agg(F.count(SID).alias("sessions"))


def weekly_sessions_forecast(
    sessions: DataFrame, horizon_start: str = "2014-12-01", weeks: int = 12, trend_weeks: int = 8
) -> DataFrame:
    """Forecast weekly sessions per channel group for the weeks from `horizon_start`.

    -> week_start, channel_group, forecast_sessions. Seasonal naive with
    growth: the same week a year earlier (52 weeks back), scaled by the
    group's growth over the last `trend_weeks` weeks against the same weeks
    a year before. Groups without a year of history use their recent mean.
    """
    hist = weekly_group_sessions(sessions.filter(F.col("created_at") < ts(horizon_start)))
    start = F.to_date(F.lit(horizon_start))
    recent = hist.filter(F.col("week_start") >= F.date_sub(start, 7 * trend_weeks))
    year_before = hist.filter(
        (F.col("week_start") >= F.date_sub(start, 7 * (52 + trend_weeks)))
        & (F.col("week_start") < F.date_sub(start, 7 * 52))
    )
    key = F.coalesce(F.col("channel_group"), F.lit(NO_GROUP))
    growth = (
        recent.groupBy(key.alias("g"))
        .agg((F.sum("sessions") / F.lit(trend_weeks)).alias("recent_mean"), F.sum("sessions").alias("recent"))
        .join(year_before.groupBy(key.alias("g")).agg(F.sum("sessions").alias("before")), "g", "left")
        .select("g", "recent_mean", F.try_divide(F.col("recent").cast("double"), F.col("before")).alias("growth"))
    )
    groups = hist.select(key.alias("g"), "channel_group").distinct()
    targets = groups.select(
        "g", "channel_group", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("h")
    ).withColumn("week_start", F.date_add(start, F.col("h") * 7))
    last_year = hist.select(
        key.alias("g"), F.date_add("week_start", 7 * 52).alias("week_start"), F.col("sessions").alias("ly")
    )
    out = targets.join(last_year, ["g", "week_start"], "left").join(growth, "g", "left")
    fc = F.when(F.col("ly").isNotNull() & F.col("growth").isNotNull(), F.col("ly") * F.col("growth")).otherwise(
        F.col("recent_mean")
    )
    return out.select(
        "week_start", "channel_group", F.greatest(F.coalesce(fc, F.lit(0.0)), F.lit(0.0)).alias("forecast_sessions")
    )


def refund_risk_model(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Chance that a sold item is refunded, and product-months with unusual refund rates.

    -> product_id, yr, mo, items, refunded, refund_rate, expected_rate,
       risk_ratio, z, flagged. A logistic regression on product, price and
       calendar month gives each item an expected refund chance; a
       product-month is flagged when its refunds exceed the expectation by
       more than three standard deviations.
    """
    refunded = refunds.select("order_item_id").distinct().withColumn("label", F.lit(1.0))
    data = (
        items.select("order_item_id", "created_at", "product_id", "price_usd")
        .join(refunded, "order_item_id", "left")
        .select(
            "order_item_id",
            "created_at",
            "product_id",
            F.col("product_id").cast("string").alias("product"),
            F.month("created_at").cast("string").alias("month"),
            F.col("price_usd").cast("double").alias("price"),
            F.coalesce("label", F.lit(0.0)).alias("label"),
        )
    )
    model = _logistic(["product", "month"], ["price"]).fit(data)
    scored = model.transform(data).withColumn("p", vector_to_array("probability")[1])
    out = scored.groupBy("product_id", F.year("created_at").alias("yr"), F.month("created_at").alias("mo")).agg(
        F.count("order_item_id").alias("items"),
        F.sum("label").cast("bigint").alias("refunded"),
        F.sum("p").alias("expected"),
        F.sum(F.col("p") * (F.lit(1.0) - F.col("p"))).alias("var"),
    )
    z = F.try_divide(F.col("refunded") - F.col("expected"), F.sqrt("var"))
    return out.select(
        "product_id",
        "yr",
        "mo",
        "items",
        "refunded",
        (F.col("refunded") / F.col("items")).alias("refund_rate"),
        (F.col("expected") / F.col("items")).alias("expected_rate"),
        F.try_divide(F.col("refunded").cast("double"), F.col("expected")).alias("risk_ratio"),
        z.alias("z"),
        F.coalesce(z > 3.0, F.lit(False)).alias("flagged"),
    )


START, CONVERSION, NULL_STATE = "(start)", "(conversion)", "(null)"


def journey_transitions(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Transition counts of visitors' channel journeys -> src, dst, n.

    A journey is a visitor's sessions in time order, from '(start)' through
    the channel of each session, ending in '(conversion)' after the visitor's
    first ordering session, or '(null)' if the visitor never ordered. Next
    sessions are found with `next_in_group`, chunked by month, so a visitor
    with a huge number of sessions is not held in one task.
    """
    buyers = session_orders(orders).select(SID, F.lit(True).alias("ordered"))
    s = sessions.select(
        "user_id",
        SID,
        "created_at",
        F.coalesce(channel_group(SEARCH_REFERERS), F.lit(NO_GROUP)).alias("channel"),
    ).join(buyers, SID, "left")
    # Order sessions by (time, id) through one sortable key.
    s = s.withColumn("_order", F.struct("created_at", SID))
    first_order = s.filter(F.col("ordered")).groupBy("user_id").agg(F.min("_order").alias("_stop"))
    s = s.join(first_order, "user_id", "left").filter(F.col("_stop").isNull() | (F.col("_order") <= F.col("_stop")))
    linked = next_in_group(
        s, "user_id", "_order", F.date_trunc("month", "created_at"), ["channel"], prefix="next_"
    )
    ends = F.when(F.col("_stop").isNotNull(), F.lit(CONVERSION)).otherwise(F.lit(NULL_STATE))
    steps = linked.select(F.col("channel").alias("src"), F.coalesce(F.col("next_channel"), ends).alias("dst"))
    firsts = s.groupBy("user_id").agg(F.min_by("channel", "_order").alias("dst")).select(
        F.lit(START).alias("src"), "dst"
    )
    return steps.unionByName(firsts).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def _conversion_probability(edges: DataFrame, removed: str | None, tolerance: float = 1e-12) -> float:
    """P(reach '(conversion)' from '(start)') with one channel's state removed (it leads to '(null)').

    The chain has one state per channel group. It is squared until the journeys
    still under way from the start have a probability below `tolerance`.
    """
    p = edges
    if removed is not None:
        p = p.withColumn("dst", F.when(F.col("src") == removed, F.lit(NULL_STATE)).otherwise(F.col("dst")))
        p = p.groupBy("src", "dst").agg(F.sum("p").alias("p"))
    absorbing = p.sparkSession.createDataFrame(
        [(CONVERSION, CONVERSION, 1.0), (NULL_STATE, NULL_STATE, 1.0)], "src string, dst string, p double"
    )
    p = p.unionByName(absorbing).checkpoint(eager=True)
    while True:
        ends = {r["dst"]: r["p"] for r in p.filter(F.col("src") == START).collect()}
        if sum(share for end, share in ends.items() if end not in (CONVERSION, NULL_STATE)) <= tolerance:
            return ends.get(CONVERSION, 0.0)
        a, b = p.alias("a"), p.alias("b")
        p = (
            a.join(b, F.col("a.dst") == F.col("b.src"))
            .groupBy(F.col("a.src").alias("src"), F.col("b.dst").alias("dst"))
            .agg(F.sum(F.col("a.p") * F.col("b.p")).alias("p"))
            .checkpoint(eager=True)
        )


def markov_channel_attribution(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders credited to channel groups by their removal effect.

    -> channel_group, removal_effect, attributed_orders, attributed_share.
    The removal effect of a channel is the relative drop in the journey
    chain's conversion probability when its state is removed; orders are
    shared in proportion to the removal effects.
    """
    counts = journey_transitions(sessions, orders)
    totals = counts.groupBy("src").agg(F.sum("n").alias("total"))
    edges = counts.join(totals, "src").select("src", "dst", (F.col("n") / F.col("total")).alias("p"))
    edges = edges.checkpoint(eager=True)
    base_p = _conversion_probability(edges, None)
    channels = [r[0] for r in edges.select("src").distinct().collect() if r[0] not in (START,)]
    effects = []
    for ch in channels:
        without = _conversion_probability(edges, ch)
        effects.append((ch, (base_p - without) / base_p if base_p > 0 else 0.0))
    spark = sessions.sparkSession
    eff = spark.createDataFrame(effects, "channel_group string, removal_effect double")
    n_orders = session_orders(orders).agg(F.sum("orders")).scalar()
    total_effect = eff.agg(F.sum("removal_effect")).scalar()
    share = F.try_divide(F.col("removal_effect"), total_effect)
    return eff.select(
        "channel_group",
        "removal_effect",
        (share * n_orders).alias("attributed_orders"),
        share.alias("attributed_share"),
    )

