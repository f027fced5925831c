"""Reports over minute rollups: peaks, imbalance, power factor, site load, audits.

Each report computes only the rollup columns it needs, so the aggregate stays
a hash aggregate over a few columns instead of the full 33-formula rollup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.time import bucket_start, utc_day
from meterflow.operators.joins import join_dimension
from meterflow.operators.slices import time_slice


def _minute_means(readings: DataFrame, *columns: str, width: int = 60) -> DataFrame:
    rows = readings.where(F.col("TS").isNotNull())
    return rows.groupBy("sensor_id", bucket_start("TS", width).alias("ts")).agg(
        *[F.avg(c).alias(c) for c in columns]
    )


def peak_demand_topk(readings: DataFrame, k: int = 3) -> DataFrame:
    """Per sensor and UTC day, the ``k`` minutes with the highest mean real power.

    Ties go to the earlier minute.  A window holds one sensor-day of minute
    rows (at most 1,440), whatever the raw volume.
    """
    minutes = _minute_means(readings, "W").where(F.col("W").isNotNull()).withColumn("day", utc_day("ts"))
    w = Window.partitionBy("sensor_id", "day").orderBy(F.col("W").desc(), F.col("ts").asc())
    ranked = minutes.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("sensor_id", "day", "rank", "ts", "W")


def phase_imbalance(readings: DataFrame) -> DataFrame:
    """Per sensor minute, largest phase-current deviation from the phase average, in percent."""
    m = _minute_means(readings, "A1", "A2", "A3")
    avg = (F.col("A1") + F.col("A2") + F.col("A3")) / F.lit(3.0)
    dev = F.greatest(F.abs(F.col("A1") - avg), F.abs(F.col("A2") - avg), F.abs(F.col("A3") - avg))
    ok = F.col("A1").isNotNull() & F.col("A2").isNotNull() & F.col("A3").isNotNull() & (avg > 0)
    return m.where(ok).select("sensor_id", "ts", (dev / avg * F.lit(100.0)).alias("imbalance_pct"))


def low_power_factor_minutes(readings: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Sensor minutes whose power factor is known and below ``threshold``."""
    m = _minute_means(readings, "W", "VA").withColumn("PF", F.try_divide(F.col("W"), F.col("VA")))
    return m.where(F.col("PF").isNotNull() & (F.col("PF") < F.lit(float(threshold)))).select(
        "sensor_id", "ts", "PF", "W", "VA"
    )


def site_load(readings: DataFrame, catalog: DataFrame, width: int = 60) -> DataFrame:
    """Total real power per catalog location and bucket, summing sensor means.

    Sensors are resolved after the per-sensor aggregate, so the join sees one
    row per sensor bucket; readings of unknown sensors drop out.
    """
    means = _minute_means(readings, "W", width=width).where(F.col("W").isNotNull())
    located = join_dimension(means, catalog.select("sensor_id", "location"), "sensor_id", "inner")
    return located.groupBy("location", "ts").agg(
        F.sum("W").alias("W"), F.count(F.lit(1)).alias("sensors")
    )


def has_legacy_counters() -> Column:
    """Whether a stored row's four counters are known and equal, as the old formula left them."""
    wh = F.col("FwdWh")
    return F.coalesce((wh == F.col("FwdVAh")) & (wh == F.col("FwdVARhC")) & (wh == F.col("FwdVARhR")), F.lit(False))


def legacy_rows(rollups: DataFrame) -> DataFrame:
    """Per sensor, stored rows whose four energy counters are equal (old formula)."""
    return rollups.where(has_legacy_counters()).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def _within_stored(readings: DataFrame, rollups: DataFrame) -> DataFrame:
    """The readings of the minutes between the first and the last stored one."""
    lo, hi = rollups.agg(F.min("ts"), F.max("ts")).first()
    return readings.where(F.lit(False)) if lo is None else time_slice(readings, lo, hi + 60.0)


def rollup_audit(readings: DataFrame, rollups: DataFrame, rel_tol: float = 1e-6) -> DataFrame:
    """Stored minutes against a fresh rollup of readings, for keys in both.

    ``w_matches`` is true when some stored copy's ``W`` equals the fresh one
    within ``rel_tol`` (both null counts as equal).
    """
    rows = _within_stored(readings, rollups)
    fresh = rows.groupBy("sensor_id", bucket_start("TS", 60).alias("ts")).agg(
        F.avg("W").alias("computed_W"),
        (F.count(F.lit(1)) / F.lit(60.0) * F.lit(100.0)).alias("computed_data_percent"),
    )
    stored = rollups.select("sensor_id", F.col("ts").cast("double").alias("ts"), F.col("W").alias("stored_W"))
    both = stored.join(fresh, ["sensor_id", "ts"], "inner")
    s, c = F.col("stored_W"), F.col("computed_W")
    close = (s.isNull() & c.isNull()) | (
        s.isNotNull() & c.isNotNull() & (F.abs(s - c) <= F.lit(rel_tol) * F.greatest(F.abs(s), F.abs(c)))
    )
    return both.groupBy("sensor_id", "ts").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("computed_W").alias("computed_W"),
        F.first("computed_data_percent").alias("computed_data_percent"),
        F.bool_or(close).alias("w_matches"),
    )


def backfill_lag(readings: DataFrame, rollups: DataFrame, width: int = 60) -> DataFrame:
    """Per reading sensor, how far its rolled-up buckets trail its readings.

    ``rolled_up_to`` is the newest stored bucket (null when none),
    ``newest_bucket`` the bucket of the newest device time, and
    ``buckets_behind`` how many buckets lie after the stored one up to and
    including the newest (all of them, counted from the oldest reading, when
    nothing is stored).
    """
    source = readings.where(F.col("TS").isNotNull()).groupBy("sensor_id").agg(
        bucket_start(F.min("TS"), width).alias("oldest_bucket"),
        bucket_start(F.max("TS"), width).alias("newest_bucket"),
    )
    stored = rollups.groupBy("sensor_id").agg(F.max(F.col("ts").cast("double")).alias("rolled_up_to"))
    both = source.join(stored, "sensor_id", "left")
    behind = F.when(
        F.col("rolled_up_to").isNull(),
        (F.col("newest_bucket") - F.col("oldest_bucket")) / F.lit(float(width)) + 1,
    ).otherwise(F.greatest((F.col("newest_bucket") - F.col("rolled_up_to")) / F.lit(float(width)), F.lit(0.0)))
    return both.select("sensor_id", "rolled_up_to", "newest_bucket", behind.cast("bigint").alias("buckets_behind"))


def site_daily_energy(daily: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog location and UTC day, the sum of its sensors' daily energy.

    ``daily`` is the result of :func:`meterflow.operators.quality.daily_energy`;
    sensors the catalog does not know are left out.
    """
    located = join_dimension(daily, catalog.select("sensor_id", "location"), "sensor_id", "inner")
    return located.groupBy("location", "day").agg(
        F.sum("energy_wh").alias("energy_wh"), F.count(F.lit(1)).alias("sensors")
    )


def rollup_drift(readings: DataFrame, rollups: DataFrame, rel_tol: float = 1e-6) -> DataFrame:
    """Per sensor and UTC day, stored minutes that disagree with a fresh rollup.

    Only minutes present both in the stored table and in the readings are
    compared.  A stored row drifts when its ``W`` or ``data_percent`` differs
    from the fresh value by more than ``rel_tol`` relative (a null on one side
    only also counts); ``minutes`` counts compared keys, ``drifted`` the keys
    with at least one drifting stored copy.  Sizes a rebuild before it runs.
    """
    rows = _within_stored(readings, rollups)
    fresh = rows.groupBy("sensor_id", bucket_start("TS", 60).alias("ts")).agg(
        F.avg("W").alias("fresh_W"),
        (F.count(F.lit(1)) / F.lit(60.0) * F.lit(100.0)).alias("fresh_pct"),
    )
    stored = rollups.select("sensor_id", F.col("ts").cast("double").alias("ts"), "W", "data_percent")
    both = stored.join(fresh, ["sensor_id", "ts"], "inner")

    def differs(a, b):
        one_null = a.isNull() != b.isNull()
        far = F.abs(a - b) > F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b))
        return one_null | F.coalesce(far, F.lit(False))

    bad = differs(F.col("W"), F.col("fresh_W")) | differs(F.col("data_percent"), F.col("fresh_pct"))
    per_key = both.groupBy("sensor_id", "ts").agg(F.bool_or(bad).alias("bad"))
    return per_key.groupBy("sensor_id", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("minutes"),
        F.count(F.when(F.col("bad"), True)).alias("drifted"),
    )
