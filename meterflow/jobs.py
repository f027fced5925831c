"""Ready-to-run jobs over a folder of tables.

Each job takes a ``SparkSession`` and a folder holding the tables as Parquet
(``readings``, ``feed_messages``, ``sensor_pages``, ``minute_rollups``), runs
one operator of the library over the whole tables with its documented
parameters, and returns the result as a ``DataFrame``.  Jobs that maintain a
table work on a copy of the stored rollup table inside the session's shared
checkpoint folder, so the given tables are never changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.time import civil_fields, civil_to_epoch, epoch_to_text
from meterflow.operators import catalog as cat
from meterflow.operators import decode, energy, forecast, quality, reports, resume, rollup, slices
from meterflow.plans import archive, backfill, cleaning, landing, levels, target
from meterflow.sources.catalog import read_catalog_pages
from meterflow.sources.feed import read_feed
from meterflow.sources.readings import read_readings
from meterflow.sources.tables import read_rollups
from meterflow.spec import METER_SPEC, spec_for
from meterflow.workspace import new_run_dir

# The site incomer: the sensor the single-sensor jobs follow by default.
INCOMER = "power_central_incomer"
# The readings span: 120 days from 2024-03-01 00:00 UTC.
SPAN_START = 1709251200.0
SPAN_END = SPAN_START + 120 * 86400.0
# Sensors picked out by the sensor-slice job: the incomer, the spare test
# bench, and an id that never reports.
SLICE_SENSORS = [INCOMER, "power_spare00_bench", "power_none_listed"]
ZONE = "Asia/Kolkata"
CLOCK_AHEAD_LIMIT = 600.0
LOW_PF = 0.8
STALE_AFTER = 3600.0


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_readings(spark, f"{folder}/readings.parquet")


def _rollups(spark: SparkSession, folder: str) -> DataFrame:
    return read_rollups(spark, f"{folder}/minute_rollups.parquet")


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, f"{folder}/feed_messages.parquet")


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return cat.catalog_records(read_catalog_pages(spark, f"{folder}/sensor_pages.parquet"))


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return cat.catalog_load(_records(spark, folder))


def latest_arrival(readings: DataFrame) -> float:
    """The newest arrival time in the readings: "now" as the data knows it."""
    value = readings.agg(F.max("TS_RECV")).first()[0]
    return 0.0 if value is None else float(value)


# Rollups ------------------------------------------------------------------

def table_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Every sensor's readings rolled up to one row per sensor and minute."""
    return rollup.rollup(_readings(spark, folder), METER_SPEC)


def sensor_rollup(spark: SparkSession, folder: str, sensor_id: str = INCOMER, start: float = SPAN_START, end: float = SPAN_END) -> DataFrame:
    """One sensor's minute rollup, for the minutes that begin in a time range."""
    return target.rollup_range(_readings(spark, folder).where(F.col("sensor_id") == sensor_id), start, end)


def gauge_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and minute, the mean of each of the 20 gauges over its non-null values."""
    return rollup.gauge_means(_readings(spark, folder))


def bucket_first(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and minute, the serial number of the earliest reading, null kept."""
    return rollup.bucket_first(_readings(spark, folder))


def bucket_last(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and minute, arrival time and the four energy counters of the latest reading."""
    return rollup.bucket_last(_readings(spark, folder))


def power_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and minute, overall and per-phase power factor as mean W over mean VA."""
    return rollup.power_factor(_readings(spark, folder))


def energy_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and minute, the energy counted inside the minute: last minus first FwdWh."""
    return rollup.energy_delta(_readings(spark, folder))


def completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and minute, rows received as a percentage of the 60 expected, uncapped."""
    return rollup.completeness(_readings(spark, folder))


def spec_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The rollup chosen by table name; names match ignoring case."""
    spec = spec_for("SCH_3")
    return rollup.rollup(_readings(spark, folder), spec)


def legacy_counters_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The minute rollup with the legacy counters: all four carry the closing FwdWh."""
    return rollup.rollup(_readings(spark, folder), METER_SPEC.with_legacy_counters())


def hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The same rollup over epoch-aligned hours, completeness against 3,600 rows."""
    return rollup.rollup(_readings(spark, folder), METER_SPEC.with_width(3600))


def nonempty_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """The sensor minutes that hold readings, with how many; empty minutes are absent."""
    return rollup.nonempty_buckets(_readings(spark, folder))


def mean_power(spark: SparkSession, folder: str) -> DataFrame:
    """Mean real power over the whole readings table, as one row."""
    return rollup.mean_power(_readings(spark, folder))


def arrival_pieces(rows: DataFrame, time: Column, n: int) -> list[DataFrame]:
    """The rows in ``n`` pieces of equal spans of arrival time, as they came in; rows without one come last."""
    lo, hi = rows.agg(F.min(time), F.max(time)).first()
    width = ((hi or 0.0) - (lo or 0.0)) / n or 1.0
    piece = F.coalesce(F.least(F.floor((time - (lo or 0.0)) / width), F.lit(n - 1)), F.lit(n - 1))
    return [rows.where(piece == i) for i in range(n)]


def rollup_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Hour, day and month rollups, brought up to date by three runs of newly arrived readings each."""
    table = new_run_dir(spark, "rollup-levels")
    for i, arrived in enumerate(arrival_pieces(_readings(spark, folder), F.col("TS_RECV"), 3)):
        levels.add_readings(spark, arrived, table, f"arrivals-{i}")
    return levels.read_levels(spark, table)


# Row-level ------------------------------------------------------------------

def readings_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading, checked against and ordered by the 37-column layout."""
    return _readings(spark, folder)


def time_slice(spark: SparkSession, folder: str, start: float = SPAN_START, end: float = SPAN_END) -> DataFrame:
    """Readings whose device time falls in a range, start included, end excluded."""
    return slices.time_slice(_readings(spark, folder), start, end)


def sensor_slice(spark: SparkSession, folder: str, sensors: Sequence[str] = SLICE_SENSORS, start: float = SPAN_START, end: float = SPAN_END) -> DataFrame:
    """Readings of the listed sensors, exact ids, within a range of device time."""
    return slices.sensor_slice(_readings(spark, folder), sensors, start, end)


def event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with ``eventTime``, the instant of its device time."""
    return slices.event_time(_readings(spark, folder))


def bucket_align(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's device time with the start of its minute."""
    return slices.bucket_align(_readings(spark, folder), 60)


def clock_skew_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Set aside readings with a clock far ahead; the rest is written as rollup input.

    Returns the quarantined rows.
    """
    out = new_run_dir(spark, "clock-skew")
    clean, held = slices.split_clock_skew(_readings(spark, folder), CLOCK_AHEAD_LIMIT)
    clean.write.parquet(f"{out}/readings")
    held.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def reading_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct readings, written to a cleaned table and read back."""
    out = new_run_dir(spark, "readings-dedup")
    quality.reading_dedup(_readings(spark, folder)).write.parquet(out)
    return read_readings(spark, out)


def readings_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with mistyped ids and wrong device times repaired, each once; what can't be repaired is set aside."""
    return cleaning.clean_readings(spark, _readings(spark, folder), _catalog(spark, folder), new_run_dir(spark, "clean-readings"))


# Time functions ---------------------------------------------------------------

def civil_to_epoch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar fields of every whole reading second in Asia/Kolkata, and back."""
    secs = (_readings(spark, folder).where(F.col("TS").isNotNull())
            .select(F.floor("TS").cast("double").alias("s")).distinct())
    fields = secs.select("s", *civil_fields("s", ZONE))
    return fields.withColumn(
        "epoch", civil_to_epoch("year", "month", "day", "hour", "minute", "second", ZONE)
    )


def epoch_to_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """A readable Asia/Kolkata date-time label for every stored rollup minute."""
    ts = _rollups(spark, folder).select(F.col("ts").cast("double").alias("ts")).distinct()
    return ts.withColumn("label", epoch_to_text("ts", ZONE))


def arrival_epoch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each broker message's arrival timestamp as epoch seconds with milliseconds."""
    return decode.arrival_seconds(_feed(spark, folder))


# Catalog --------------------------------------------------------------------------

def catalog_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the fetched catalog pages, in catalog order, incomplete ones too."""
    return _records(spark, folder)


def catalog_load(spark: SparkSession, folder: str) -> DataFrame:
    """The current catalog: one record per sensor with its family and message topic."""
    return _catalog(spark, folder)


def catalog_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog records that cannot be used, naming the first missing field."""
    return cat.catalog_rejects(_records(spark, folder))


def sensor_family(spark: SparkSession, folder: str) -> DataFrame:
    """The family name of every catalog record's channel."""
    return cat.with_family(_records(spark, folder))


def topic_path(spark: SparkSession, folder: str) -> DataFrame:
    """The message topic every catalog record would produce."""
    return cat.with_topic(_records(spark, folder))


def sensor_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors registered more than once, with their first and current location."""
    return cat.sensor_moves(_records(spark, folder))


def topic_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Topics that two or more current sensors would claim."""
    return cat.topic_collisions(_catalog(spark, folder))


# Feed ----------------------------------------------------------------------------

def message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every broker message with key and value decoded to text."""
    return decode.message_decode(_feed(spark, folder))


def incomer_topic(spark: SparkSession, folder: str) -> str | None:
    """The incomer's current topic, or None when the catalog lacks it."""
    row = _catalog(spark, folder).where(F.col("sensor_id") == INCOMER).select("topic").first()
    return None if row is None else row[0]


def topic_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads on the incomer's current topic."""
    topic = incomer_topic(spark, folder)
    feed = _feed(spark, folder)
    if topic is None:
        return feed.where(F.lit(False)).select(F.col("value").cast("string").alias("value"))
    return decode.topic_filter(feed, topic)


def decode_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Valid payloads split into 35 numbers, device time named ``timestamp``."""
    return decode.decode_payloads(_feed(spark, folder))


def decode_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid payloads as readings, one per catalog sensor holding the message's topic."""
    return decode.decode_readings(_feed(spark, folder), _catalog(spark, folder))


def payload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Broker messages whose payload cannot be decoded, with the reason."""
    return decode.payload_rejects(_feed(spark, folder))


def topic_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every broker message with the current sensor holding its topic, or null."""
    return decode.topic_lookup(_feed(spark, folder), _catalog(spark, folder))


def unresolved_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic, well-formed messages no current sensor holds."""
    return decode.unresolved_messages(_feed(spark, folder), _catalog(spark, folder))


def land_feed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Land the feed as readings (with quarantine) and return the landed rows."""
    out = new_run_dir(spark, "landed-feed")
    landed = landing.land_feed(spark, f"{folder}/feed_messages.parquet", lambda: _catalog(spark, folder), out)
    return landed


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Land the feed, then the quarantined messages that moved sensors sent on an old topic; returns the latter's readings."""
    out = new_run_dir(spark, "replayed-feed")
    landing.land_feed(spark, f"{folder}/feed_messages.parquet", lambda: _catalog(spark, folder), out)
    return landing.replay_quarantine(spark, out, _records(spark, folder))


def readings_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Add to a copy of the readings table what reached the broker but was never inserted."""
    table = new_run_dir(spark, "filled-readings")
    _readings(spark, folder).write.parquet(table)
    return landing.fill_gaps(spark, table, land_feed_readings(spark, folder))


# Resume points and backfills -------------------------------------------------------------

def resume_point(spark: SparkSession, folder: str) -> DataFrame:
    """Where a whole-table backfill of the stored rollup table resumes."""
    return resume.resume_point(_readings(spark, folder), _rollups(spark, folder))


def sensor_resume_points(spark: SparkSession, folder: str) -> DataFrame:
    """Where each reporting sensor's own backfill resumes."""
    return resume.sensor_resume_points(_readings(spark, folder), _rollups(spark, folder))


def _working_target(spark: SparkSession, folder: str, name: str) -> str:
    path = new_run_dir(spark, name)
    target.create_table(spark, _rollups(spark, folder), path)
    return path


def table_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a copy of the stored rollup table up to the latest arrival."""
    readings = _readings(spark, folder)
    path = _working_target(spark, folder, "table-backfill")
    return backfill.table_backfill(spark, readings, path, end=latest_arrival(readings))


def sensor_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sensor backfill of every reporting sensor up to the latest arrival."""
    readings = _readings(spark, folder)
    path = _working_target(spark, folder, "sensor-backfill")
    return backfill.sensor_backfill(spark, readings, path, end=latest_arrival(readings))


def readings_archive(spark: SparkSession, folder: str, age_days: float = 30.0) -> DataFrame:
    """Complete a copy of the rollup table, then move old rolled-up readings out of a copy of the readings; returns those moved."""
    readings = _readings(spark, folder)
    rollups = _working_target(spark, folder, "archive-rollups")
    backfill.sensor_backfill(spark, readings, rollups, end=latest_arrival(readings))
    live = new_run_dir(spark, "live-readings")
    archive.write_live(readings, live)
    return archive.archive_readings(spark, live, new_run_dir(spark, "readings-archive"), target.read_table(spark, rollups), age_days)


def backfill_own_table(spark: SparkSession, folder: str) -> DataFrame:
    """The whole of a copy of the stored rollup table after it was brought up to date in place."""
    path = _working_target(spark, folder, "own-table")
    backfill.update_table(spark, f"{folder}/readings.parquet", path)
    return target.read_table(spark, path)


def backfill_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Day-by-day catch-up of a copy of the stored rollup table."""
    readings = _readings(spark, folder)
    path = _working_target(spark, folder, "catch-up")
    return backfill.backfill_catch_up(spark, readings, path, end=latest_arrival(readings), chunk=86400.0)


def rollup_append(spark: SparkSession, folder: str, start: float = SPAN_START, end: float = SPAN_END) -> DataFrame:
    """Append a time range's minute rollup to a copy of the table, skipping stored keys."""
    readings = _readings(spark, folder)
    path = _working_target(spark, folder, "rollup-append")
    target.append_new(spark, path, target.rollup_range(readings, start, end))
    return target.read_table(spark, path)


def rollup_upsert(spark: SparkSession, folder: str, start: float = SPAN_START, end: float = SPAN_END) -> DataFrame:
    """Merge a time range's minute rollup into a copy of the table."""
    readings = _readings(spark, folder)
    path = _working_target(spark, folder, "rollup-upsert")
    target.upsert(spark, path, target.rollup_range(readings, start, end))
    return target.read_table(spark, path)


def target_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table with one row per key, written out and read back."""
    out = new_run_dir(spark, "target-dedup")
    target.dedup_table(_rollups(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def legacy_counter_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table, written anew with true counters in the rows of the legacy formula."""
    path = new_run_dir(spark, "repaired-rollups")
    target.create_table(spark, target.repair_legacy_counters(_readings(spark, folder), _rollups(spark, folder)), path)
    return target.read_table(spark, path)


def late_reading_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild stored minutes that got readings after the table's newest arrival."""
    readings = _readings(spark, folder)
    stored = _rollups(spark, folder)
    cutoff = stored.agg(F.max("TS_RECV")).first()[0]
    cutoff = 0.0 if cutoff is None else float(cutoff)
    path = _working_target(spark, folder, "late-rebuild")
    rebuilt_dir = new_run_dir(spark, "late-rebuilt")
    keys = target.late_minutes(readings, stored, cutoff)
    target.write_table(target.rebuild_minutes(readings, keys), rebuilt_dir, mode="overwrite")
    rebuilt = target.read_table(spark, rebuilt_dir)
    target.upsert(spark, path, rebuilt)
    return rebuilt


def load_forecast(spark: SparkSession, folder: str, start: float | None = None) -> DataFrame:
    """Every sensor's hourly load for a week from ``start``, by default the last midnight that the readings reach a week beyond."""
    readings = _readings(spark, folder)
    if start is None:
        start = (latest_arrival(readings) - 7 * 86400) // 86400 * 86400
    return forecast.load_forecast(readings, start)


# Quality and reports ---------------------------------------------------------------

def arrival_latency_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: readings, late readings (over 60 s) and arrival delay statistics."""
    return quality.arrival_latency_stats(_readings(spark, folder))


def approx_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, approximate median, 95th and 99th percentile of arrival delay."""
    return quality.approx_latency_quantiles(_readings(spark, folder))


def approx_daily_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct sensors reporting on each UTC day."""
    return quality.approx_daily_sensors(_readings(spark, folder))


def meter_resets(spark: SparkSession, folder: str) -> DataFrame:
    """Every point where a sensor's energy counter fell between neighbouring readings."""
    return quality.meter_resets(_readings(spark, folder))


def gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's runs of empty minutes between minutes with readings."""
    return quality.gap_report(_readings(spark, folder))


def daily_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and UTC day: readings, minutes with readings, percent of 86,400."""
    return quality.daily_completeness(_readings(spark, folder))


def daily_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and UTC day: first and last FwdWh and their difference."""
    return quality.daily_energy(_readings(spark, folder))


def energy_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and UTC day, energy lost between minutes and across meter resets."""
    return energy.energy_reconciliation(_readings(spark, folder))


def monthly_energy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and local month: energy used, half-hour peak demand and power factor."""
    return energy.monthly_energy_report(_readings(spark, folder), _catalog(spark, folder), ZONE, CLOCK_AHEAD_LIMIT)


def site_energy_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Per local month, site and family: energy used where each meter stood at the time, with subtotals."""
    pages = read_catalog_pages(spark, f"{folder}/sensor_pages.parquet")
    return energy.site_energy_statement(_readings(spark, folder), cat.placements(cat.catalog_records(pages), pages), ZONE, CLOCK_AHEAD_LIMIT)


def sensor_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: rows, device and arrival time ranges, minutes covered."""
    return quality.sensor_activity(_readings(spark, folder))


def unknown_sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings from ids the catalog lacks, with the id they most likely mean."""
    return quality.unknown_sensor_readings(_readings(spark, folder), _catalog(spark, folder))


def stale_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog sensors silent for an hour before the latest arrival."""
    readings = _readings(spark, folder)
    return quality.stale_sensors(readings, _catalog(spark, folder), latest_arrival(readings), STALE_AFTER)


def site_load(spark: SparkSession, folder: str) -> DataFrame:
    """Total real power per catalog location and minute, summing sensor means."""
    return reports.site_load(_readings(spark, folder), _catalog(spark, folder))


def peak_demand_topk(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and UTC day, the three minutes of highest mean real power."""
    return reports.peak_demand_topk(_readings(spark, folder), 3)


def phase_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and minute, the phase-current imbalance in percent."""
    return reports.phase_imbalance(_readings(spark, folder))


def low_power_factor_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor minutes whose power factor is below 0.8."""
    return reports.low_power_factor_minutes(_readings(spark, folder), LOW_PF)


def legacy_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, stored rows written by the legacy formula (four equal counters)."""
    return reports.legacy_rows(_rollups(spark, folder))


def rollup_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored minutes against a fresh rollup of the readings, key by key."""
    return reports.rollup_audit(_readings(spark, folder), _rollups(spark, folder))


def backfill_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, how many minutes of its readings the stored table still lacks at the end."""
    return reports.backfill_lag(_readings(spark, folder), _rollups(spark, folder))


def site_daily_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog location and UTC day, the energy its sensors counted."""
    daily = quality.daily_energy(_readings(spark, folder))
    return reports.site_daily_energy(daily, _catalog(spark, folder))


def rollup_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and UTC day, how many stored minutes disagree with a fresh rollup."""
    return reports.rollup_drift(_readings(spark, folder), _rollups(spark, folder))
