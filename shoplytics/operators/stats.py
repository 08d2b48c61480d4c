"""What is chance and what isn't: z-tests of page tests, and intervals by resampling."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

from shoplytics.functions.exprs import money_ratio
from shoplytics.operators.sessions import SID, channel_group, sessions_with_orders

#: Resamples per interval; its ends then vary by about a hundredth of its width.
RESAMPLES = 10_000

@pandas_udf(DoubleType())
def normal_two_sided_p(z: pd.Series) -> pd.Series:
    """Two-sided tail probability of a standard normal: erfc(|z| / sqrt(2))."""
    return z.map(lambda v: None if v is None or pd.isna(v) else math.erfc(abs(v) / math.sqrt(2.0)))


def two_proportion_z(n_c: Column, x_c: Column, n_t: Column, x_t: Column) -> Column:
    """z of rate_t - rate_c with the pooled standard error; null if undefined."""
    n_c, x_c, n_t, x_t = (c.cast("double") for c in (n_c, x_c, n_t, x_t))
    p = F.try_divide(x_c + x_t, n_c + n_t)
    se = F.sqrt(p * (F.lit(1.0) - p) * (F.try_divide(F.lit(1.0), n_c) + F.try_divide(F.lit(1.0), n_t)))
    return F.when((p > 0) & (p < 1), F.try_divide(F.try_divide(x_t, n_t) - F.try_divide(x_c, n_c), se))


def ab_test_significance(
    test_rows: DataFrame,
    variant_col: str = "landing_page",
    trials_col: str = "total_session",
    successes_col: str = "bounced_session",
    control: str = "/home",
    treatment: str = "/lander-1",
    cap_successes: bool = False,
) -> DataFrame:
    """Two-proportion z-test between two variants of a test result; one row.

    -> control, treatment, n_c, x_c, n_t, x_t, rate_c, rate_t, z, p_value.
    `test_rows` has one row per variant (for example landing_page_test or
    billing_page_test). With `cap_successes`, successes above the trials are
    capped (a session may place several orders).
    """
    succ = F.col(successes_col)
    if cap_successes:
        succ = F.least(succ, F.col(trials_col))
    v = F.col(variant_col)
    pair = test_rows.agg(
        F.coalesce(F.sum(F.when(v == control, F.col(trials_col))), F.lit(0)).cast("bigint").alias("n_c"),
        F.coalesce(F.sum(F.when(v == control, succ)), F.lit(0)).cast("bigint").alias("x_c"),
        F.coalesce(F.sum(F.when(v == treatment, F.col(trials_col))), F.lit(0)).cast("bigint").alias("n_t"),
        F.coalesce(F.sum(F.when(v == treatment, succ)), F.lit(0)).cast("bigint").alias("x_t"),
    )
    z = two_proportion_z(F.col("n_c"), F.col("x_c"), F.col("n_t"), F.col("x_t"))
    out = pair.select(
        F.lit(control).alias("control"),
        F.lit(treatment).alias("treatment"),
        "n_c",
        "x_c",
        "n_t",
        "x_t",
        F.try_divide(F.col("x_c").cast("double"), F.col("n_c").cast("double")).alias("rate_c"),
        F.try_divide(F.col("x_t").cast("double"), F.col("n_t").cast("double")).alias("rate_t"),
        z.alias("z"),
    )
    return out.withColumn("p_value", F.when(F.col("z").isNotNull(), normal_two_sided_p(F.col("z"))))


@pandas_udf(ArrayType(DoubleType()))
def resampled_means(values: pd.Series, counts: pd.Series) -> pd.Series:
    """The 2.5% and 97.5% quantiles of a mean over resamples with replacement.

    The sample is given as its distinct values and how often each occurs. How often
    each is drawn is multinomial, so no single observation is ever drawn.
    """

    def interval(value: np.ndarray, count: np.ndarray) -> list[float]:
        random, n = np.random.default_rng(1), int(count.sum())
        means = np.concatenate([random.multinomial(n, count / n, size=100) @ value / n for _ in range(RESAMPLES // 100)])
        return np.quantile(means, [0.025, 0.975]).tolist()

    return pd.Series([interval(np.asarray(v, dtype="f8"), np.asarray(c, dtype="i8")) for v, c in zip(values, counts, strict=True)])


def bootstrap_revenue_interval(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue per session of each channel and device, with its 95% bootstrap interval.

    -> channel_group, device_type, sessions, orders, revenue_per_session, low, high.
    Sessions are first folded to the distinct amounts they brought in, which are few
    since prices are.
    """
    keys = ["channel_group", "device_type"]
    per_session = sessions_with_orders(sessions.select(SID, channel_group().alias("channel_group"), "device_type"), orders)
    amounts = per_session.groupBy(*keys, F.coalesce("revenue_usd", F.lit(0)).alias("usd")).agg(F.count(SID).alias("n"), F.sum("orders").alias("orders"))
    found = F.sort_array(F.collect_list(F.struct(F.col("usd").cast("double").alias("usd"), "n"))).alias("found")
    out = amounts.groupBy(*keys).agg(F.sum("n").alias("sessions"), F.sum("orders").alias("orders"), F.sum(F.col("usd") * F.col("n")).alias("revenue"), found)
    return out.withColumn("ends", resampled_means("found.usd", "found.n")).select(
        *keys, "sessions", "orders", money_ratio("revenue", "sessions").alias("revenue_per_session"), F.col("ends")[0].alias("low"), F.col("ends")[1].alias("high")
    )
