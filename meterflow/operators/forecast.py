"""Forecasting hourly load from the readings that have arrived so far.

Sensors share the shape of a day: a curve with one peak and one trough, fitted
to all of them together.  Each sensor adds its own level, the median over its
hours, so that a few wrong readings don't shift it.  A sensor that has reported
for a few hours only still gets a sensible curve for the whole day.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR = 3600.0
DAY = 24


def _curve(hour: Column) -> tuple[Column, Column]:
    angle = (hour % DAY + 0.5) * (2 * math.pi / DAY)
    return F.cos(angle), F.sin(angle)


def _daily_shape(hours: DataFrame) -> tuple[float, float]:
    """How the logarithm of the load follows the day's cosine and sine, sensor levels taken out."""
    c, s = _curve(F.col("hour"))
    points = hours.where("W > 0").select("sensor_id", c.alias("c"), s.alias("s"), F.log("W").alias("y"))
    pairs = ["cc", "ss", "cs", "cy", "sy"]
    own = points.groupBy("sensor_id").agg(*[(F.covar_pop(pair[0], pair[1]) * F.count("*")).alias(pair) for pair in pairs])
    cc, ss, cs, cy, sy = (v or 0.0 for v in own.agg(*[F.sum(pair) for pair in pairs]).first())
    scale = cc * ss - cs * cs
    if scale <= 1e-9 * max(cc, ss, 1.0) ** 2:
        return 0.0, 0.0  # too few hours to tell a shape
    return (cy * ss - sy * cs) / scale, (sy * cc - cy * cs) / scale


def load_forecast(readings: DataFrame, start: float, hours: int = 7 * DAY, ahead_limit: float = 600.0) -> DataFrame:
    """Each sensor's mean real power ``W`` in each of the hours from ``start``, a whole hour.

    Only readings that arrived before ``start`` count, without those that lack
    a time or a power or whose clock was more than ``ahead_limit`` ahead.  A
    sensor without any has no forecast.
    """
    known = readings.where((F.col("TS_RECV") < start) & F.col("W").isNotNull() & (F.col("TS") - F.col("TS_RECV") <= ahead_limit))
    past = known.groupBy("sensor_id", F.floor(F.col("TS") / HOUR).alias("hour")).agg(F.avg("W").alias("W"))
    cosine, sine = _daily_shape(past)

    def shape(hour: Column) -> Column:
        c, s = _curve(hour)
        return F.exp(c * cosine + s * sine)

    levels = past.groupBy("sensor_id").agg(F.median(F.col("W") / shape(F.col("hour"))).alias("level"))
    first = int(start // HOUR)
    return (levels.withColumn("hour", F.explode(F.sequence(F.lit(first), F.lit(first + hours - 1))))
            .select("sensor_id", (F.col("hour") * HOUR).alias("ts"), (F.col("level") * shape(F.col("hour"))).alias("W")))
