"""How many visits are open at the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.operators.sessions import SID


def begun(at: Column, minute: Column) -> Column:
    """A minute of the hour of `at`. Truncating would go through the session's time zone, which may skip an hour."""
    return F.make_timestamp_ntz(F.year(at), F.month(at), F.day(at), F.hour(at), minute, F.lit(0))


def concurrent_sessions_peak(pageviews: DataFrame) -> DataFrame:
    """Most visits open at one moment of each hour, and when that was first reached.

    -> day, hr, peak_sessions, peak_at. A visit is open from its first to its last
    pageview, both instants included. Starts add one and ends take one away; the
    sum so far is the number of open visits. It is taken within each minute, from
    the sum of the minutes before, so no task goes through all visits.
    """
    visits = pageviews.groupBy(SID).agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"))
    change = lambda at, n: F.struct(at.alias("at"), F.lit(n).alias("change"))
    # Times have microseconds, so a visit has ended one microsecond after its last view.
    events = visits.select(F.inline(F.array(change(F.col("first"), 1), change(F.col("last") + F.expr("INTERVAL 0.000001 SECOND"), -1))))
    span = events.agg(begun(F.min("at"), F.lit(0)).alias("low"), begun(F.max("at"), F.lit(0)).alias("high"))
    hours = span.filter("low IS NOT NULL").select(F.explode(F.sequence("low", "high", F.expr("INTERVAL 1 HOUR"))).alias("at"))
    changes = events.unionByName(hours.withColumn("change", F.lit(0))).groupBy("at").agg(F.sum("change").alias("change"))
    changes = changes.withColumn("minute", begun(F.col("at"), F.minute("at")))

    earlier = lambda order: order.rowsBetween(Window.unboundedPreceding, -1)
    minutes = changes.groupBy("minute").agg(F.sum("change").alias("change")).withColumn("day", F.to_date("minute"))
    days = minutes.groupBy("day").agg(F.sum("change").alias("change"))  # few rows, whatever the traffic
    days = days.select("day", F.coalesce(F.sum("change").over(earlier(Window.orderBy("day"))), F.lit(0)).alias("open_at_midnight"))
    in_day = F.coalesce(F.sum("change").over(earlier(Window.partitionBy("day").orderBy("minute"))), F.lit(0))
    minutes = minutes.withColumn("before", in_day).join(days, "day").select("minute", (F.col("before") + F.col("open_at_midnight")).alias("before"))

    now_open = F.col("before") + F.sum("change").over(Window.partitionBy("minute").orderBy("at"))
    peak = F.min(F.struct((-F.col("open")).alias("less"), "at")).alias("peak")
    return (
        changes.join(minutes, "minute").select("at", now_open.alias("open"))
        .groupBy(F.to_date("at").alias("day"), F.hour("at").alias("hr")).agg(peak).filter("peak.less < 0")
        .select("day", "hr", (-F.col("peak.less")).alias("peak_sessions"), F.col("peak.at").alias("peak_at"))
    )
