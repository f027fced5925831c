"""Live rollups over event-time windows.

The same :class:`~meterflow.spec.RollupSpec` aggregates as the batch rollup
run over tumbling windows of device time, one query for all sensors.  In
complete mode a late reading revises its window; with a watermark, state is
bounded and each window is emitted once when it closes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.time import epoch_to_timestamp
from meterflow.operators.decode import decode_readings, decoded_messages
from meterflow.operators.joins import join_dimension
from meterflow.operators.rollup import rollup_aggregates, rollup_projection
from meterflow.schema import READINGS_COLUMNS
from meterflow.spec import METER_SPEC, RollupSpec

EVENT_TIME = "eventTime"


# Device clocks further ahead of arrival than this are not trusted to move a
# shared watermark.
MAX_CLOCK_AHEAD = 600.0


def _fast(spec: RollupSpec, max_ahead: float) -> "F.Column":
    return F.col(spec.time) - F.col("TS_RECV") > F.lit(float(max_ahead))


def fast_clock_readings(readings: DataFrame, spec: RollupSpec = METER_SPEC, max_ahead: float = MAX_CLOCK_AHEAD) -> DataFrame:
    """The readings that a watermarked rollup leaves out because their clock runs ahead.

    A second query on the same source writes them to a quarantine table, so
    that none is lost.
    """
    return readings.where(F.col(spec.key).isNotNull() & _fast(spec, max_ahead))


def with_event_time(readings: DataFrame, spec: RollupSpec = METER_SPEC,
                    watermark: str | None = None, max_ahead: float = MAX_CLOCK_AHEAD) -> DataFrame:
    """Readings with a device-time ``eventTime``; rows without device time or key drop out.

    With ``watermark`` (e.g. ``"10 minutes"``) the column carries that
    event-time watermark, and windows built on it may be finalised and evicted.
    One watermark serves every sensor, so readings whose device time runs more
    than ``max_ahead`` seconds ahead of their arrival are left out first: a
    single meter with a clock a day fast would otherwise make every other
    meter's readings late.  :func:`fast_clock_readings` gives them for a quarantine.
    """
    rows = (readings.where(F.col(spec.time).isNotNull() & F.col(spec.key).isNotNull())
            .withColumn(EVENT_TIME, epoch_to_timestamp(spec.time)))
    if not watermark:
        return rows
    trusted = rows.where(~F.coalesce(_fast(spec, max_ahead), F.lit(False)))
    return trusted.withWatermark(EVENT_TIME, watermark)


def _window(spec: RollupSpec):
    return F.window(F.col(EVENT_TIME), f"{spec.width} seconds").alias("window")


def windowed_rollup(readings: DataFrame, spec: RollupSpec = METER_SPEC,
                    watermark: str | None = None) -> DataFrame:
    """Every rollup formula per sensor and tumbling window of device time.

    Columns: ``window`` then the rollup columns, without ``ts``.
    """
    timed = with_event_time(readings, spec, watermark)
    agg = timed.groupBy(_window(spec), F.col(spec.key)).agg(*rollup_aggregates(spec))
    return agg.select("window", *rollup_projection(spec))


def window_rows(windowed: DataFrame) -> DataFrame:
    """Windowed rollup rows as rollup-table rows: ``ts`` is the window start."""
    cols = [c for c in windowed.columns if c != "window"]
    return windowed.select(*cols, F.unix_micros(F.col("window.start")).cast("double").alias("_us")) \
        .withColumn("ts", F.col("_us") / F.lit(1e6)).drop("_us")


def live_power(readings: DataFrame, spec: RollupSpec = METER_SPEC, watermark: str | None = None) -> DataFrame:
    """Per sensor and window, the mean real power (the narrowed live view)."""
    timed = with_event_time(readings, spec, watermark)
    return timed.groupBy(_window(spec), F.col(spec.key)).agg(F.avg("W").alias("W"))


def site_totals(sensor_windows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per location and window, the sum of sensor means and how many sensors.

    Applied to each trigger's complete per-sensor result (a batch table), so
    the stream itself keeps only one aggregation state.
    """
    means = sensor_windows.where(F.col("W").isNotNull())
    located = join_dimension(means, catalog.select("sensor_id", "location"), "sensor_id", "inner")
    return located.groupBy("location", "window").agg(
        F.sum("W").alias("W"), F.count(F.lit(1)).alias("sensors")
    )


def feed_readings(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Decoded and resolved feed messages as readings (stream-static join)."""
    return decode_readings(feed, catalog)


def readings_by_topic(feed: DataFrame) -> DataFrame:
    """Valid messages as readings whose ``sensor_id`` is the topic, for streams that name sensors later."""
    return decoded_messages(feed).withColumnRenamed("sensor_topic", "sensor_id")


def topic_windows(feed: DataFrame, spec: RollupSpec = METER_SPEC, watermark: str | None = None) -> DataFrame:
    """The windowed rollup of valid messages by topic, which stands in ``sensor_id``."""
    return windowed_rollup(readings_by_topic(feed), spec, watermark)


def name_sensors(windows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows of :func:`topic_windows` for the sensors that hold their topics in ``catalog``."""
    sensors = catalog.select(F.col("topic").alias("_topic"), F.col("sensor_id").alias("_sensor"))
    named = join_dimension(windows.withColumnRenamed("sensor_id", "_topic"), sensors, "_topic")
    return named.withColumnRenamed("_sensor", "sensor_id").select(*windows.columns)


def topic_readings(feed: DataFrame, topic: str, sensor_id: str) -> DataFrame:
    """Readings of one sensor from the valid messages on its topic, repeats kept."""
    wanted = F.lit(bytearray(topic.encode("utf-8")))
    own = decoded_messages(feed.where(F.col("key") == wanted))
    return own.withColumn("sensor_id", F.lit(sensor_id)).select(*READINGS_COLUMNS)


def keep_current(spark, readings: DataFrame, table: str, checkpoint: str,
                 spec: RollupSpec = METER_SPEC, trigger: dict | None = None):
    """Keep the rollup table at ``table`` equal to the rollup of every reading so far.

    The windowed aggregation runs in update mode, so each trigger emits only
    the sensor windows whose rows changed, recomputed over all their rows; the
    trigger then upserts them into the day-partitioned table.  The upsert is
    deterministic, so a trigger replayed from the checkpoint after a failure
    rewrites the same rows instead of adding any.
    """
    from meterflow.plans.target import upsert
    from meterflow.streaming import sinks

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(spark, table, window_rows(batch))

    rolled = windowed_rollup(readings, spec)
    return sinks.run(sinks.foreach_trigger(rolled, merge, checkpoint, "update", trigger))
