"""Energy used according to a meter's counter, which may reset.

A sensor's readings are reduced to one row per minute first: where the counter
began and ended, and what it rose and fell by inside.  Steps from one minute to
the next are then taken over those rows, so a busy sensor costs no task more
than its minutes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.time import local_wall_clock, utc_day
from meterflow.operators.joins import join_dimension

_ORDER = ["TS", "TS_RECV", "srl"]


def counter_minutes(readings: DataFrame, counter: str = "FwdWh", *others: Column, parts: tuple[str, ...] = ()) -> DataFrame:
    """Per sensor and ``minute`` (minutes since the epoch), how the counter moved.

    ``first`` and ``last`` are the outer readings that have a counter, ``falls``
    the pairs of neighbouring readings between which it fell, ``rises`` the sum
    of its rises and ``delta`` the minute's closing less its opening value, null
    if either reading has none.  Repeated readings collapse before the shuffle.
    ``others`` are further aggregates over all the minute's rows.  Columns
    named in ``parts`` split a minute further.
    """
    row = F.struct(*_ORDER, F.col(counter).alias("v"))
    minutes = (readings.where(F.col("TS").isNotNull())
               .groupBy("sensor_id", F.floor(F.col("TS") / 60.0).alias("minute"), *parts)
               .agg(F.array_sort(F.collect_set(row)).alias("_all"), *others)
               .withColumn("_set", F.filter("_all", lambda r: r["v"].isNotNull())))
    more = F.greatest(F.size("_set") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("_set", 1, more), F.slice("_set", 2, more), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    rises = F.aggregate("_pairs", F.lit(0.0), lambda total, p: total + F.greatest(p["b"]["v"] - p["a"]["v"], F.lit(0.0)))
    return minutes.withColumn("_pairs", pairs).select(
        "*", F.get("_set", F.lit(0)).alias("first"), F.try_element_at("_set", F.lit(-1)).alias("last"),
        F.filter("_pairs", lambda p: p["a"]["v"] > p["b"]["v"]).alias("falls"), rises.alias("rises"),
        (F.element_at("_all", -1)["v"] - F.col("_all")[0]["v"]).alias("delta")).drop("_all", "_set", "_pairs")


def energy_reconciliation(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC day, the energy that minute deltas miss.

    ``used_wh`` sums the counter's rises from reading to reading, so a reset
    costs nothing; ``minute_wh`` sums the rollup's minute deltas; ``lost_wh`` is
    the difference.  Days without any counter value give no row.
    """
    minutes = counter_minutes(readings).where(F.col("last").isNotNull()).withColumn("day", utc_day(F.col("minute") * 60))
    step = F.col("first.v") - F.lag("last.v").over(Window.partitionBy("sensor_id", "day").orderBy("minute"))
    days = minutes.withColumn("step", step).groupBy("sensor_id", "day").agg(
        F.coalesce(F.sum("delta"), F.lit(0.0)).alias("minute_wh"),
        (F.max_by("last.v", "minute") - F.min_by("first.v", "minute")).alias("rise_wh"),
        F.sum(F.size("falls") + F.when(F.col("step") < 0, 1).otherwise(0)).alias("resets"),
        F.sum(F.col("rises") + F.greatest(F.coalesce("step", F.lit(0.0)), F.lit(0.0))).alias("used_wh"))
    return days.withColumn("lost_wh", F.round(F.col("used_wh") - F.col("minute_wh"), 3))


def monthly_energy_report(readings: DataFrame, catalog: DataFrame, zone: str, max_ahead: float = 600.0) -> DataFrame:
    """Per catalog sensor and calendar month of ``zone``: energy, half-hour peak demand and power factor.

    A rise of the counter counts in the month of the later reading, so months
    add up to all energy used.  Readings whose clock runs more than
    ``max_ahead`` seconds ahead of their arrival are left out.
    """
    trusted = readings.where(F.col("TS") - F.col("TS_RECV") <= float(max_ahead))
    sums = [f(c).alias(f"{name}_{c}") for c in ("W", "VA") for name, f in (("sum", F.sum), ("n", F.count))]
    before = F.last("last.v", ignorenulls=True).over(
        Window.partitionBy("sensor_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1))
    minutes = (counter_minutes(trusted, "FwdWh", *sums)
               .withColumn("energy", F.col("rises") + F.greatest(F.coalesce(F.col("first.v") - before, F.lit(0.0)), F.lit(0.0)))
               .withColumn("month", F.trunc(local_wall_clock(F.col("minute") * 60, zone).cast("date"), "month")))
    totals = [F.sum(c).alias(c) for c in ("energy", "sum_W", "n_W", "sum_VA", "n_VA")]
    halves = minutes.groupBy("sensor_id", "month", F.floor(F.col("minute") / 30).alias("half")).agg(*totals)
    demand = F.when(F.col("n_W") > 0, F.struct((F.col("sum_W") / F.col("n_W")).alias("W"), (-F.col("half")).alias("back")))
    months = halves.withColumn("demand", demand).groupBy("sensor_id", "month").agg(F.max("demand").alias("peak"), *totals)
    mean_w, mean_va = (F.try_divide(F.col(f"sum_{c}"), F.col(f"n_{c}")) for c in ("W", "VA"))
    return join_dimension(months, catalog.select("sensor_id", "location"), "sensor_id").select(
        "sensor_id", "month", "location", F.col("energy").alias("energy_wh"), F.col("peak.W").alias("peak_W"),
        (F.col("peak.back") * -1800.0).alias("peak_ts"), F.try_divide(mean_w, mean_va).alias("PF"))


def site_energy_statement(readings: DataFrame, placements: DataFrame, zone: str, max_ahead: float = 600.0) -> DataFrame:
    """Per calendar month of ``zone``, site and sensor family: energy used and sensors, with subtotals.

    ``placements`` (see :func:`meterflow.operators.catalog.placements`) say
    where a sensor stood when; each rise of its counter counts where it stood
    at the end of the rise.  A null family is the subtotal of a site, a null
    site as well that of the month.  Readings whose clock runs more than
    ``max_ahead`` seconds ahead of their arrival are left out.
    """
    trusted = readings.where(F.col("TS") - F.col("TS_RECV") <= float(max_ahead)).select("sensor_id", *_ORDER, "FwdWh")
    moves = placements.groupBy("sensor_id").agg(F.array_sort(F.collect_list("since")).alias("moves"))
    placed = join_dimension(trusted, moves, "sensor_id")
    # A minute in which a sensor moved is split there.
    place = F.size(F.filter("moves", lambda since: since <= F.col("TS")))
    minutes = counter_minutes(placed.withColumn("place", place), parts=("place",)).where(F.col("last").isNotNull())
    step = F.col("first.v") - F.lag("last.v").over(Window.partitionBy("sensor_id").orderBy("minute", "place"))
    energy = F.col("rises") + F.greatest(F.coalesce(step, F.lit(0.0)), F.lit(0.0))
    month = F.trunc(local_wall_clock(F.col("minute") * 60, zone).cast("date"), "month").alias("month")
    used = minutes.withColumn("energy", energy).groupBy("sensor_id", "place", month).agg(F.sum("energy").alias("energy"))
    numbered = placements.withColumn("place", F.row_number().over(Window.partitionBy("sensor_id").orderBy("since"))).drop("since")
    sites = join_dimension(used, numbered, ["sensor_id", "place"])
    month, site, family = F.col("month"), F.col("location"), F.col("family")
    return (sites.groupingSets([[month, site, family], [month, site], [month]], month, site, family)
            .agg(F.sum("energy").alias("energy_wh"), F.count_distinct("sensor_id").alias("sensors")))
