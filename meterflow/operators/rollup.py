"""Per-sensor bucket rollups of meter readings.

One pass groups readings by sensor and epoch-aligned bucket and evaluates every
formula of a :class:`~meterflow.spec.RollupSpec` at once: gauge means, power
factors as ratios of means, the bucket's first and last values in device-time
order, counter deltas and data completeness.  Grouping on (sensor, bucket)
spreads even a very busy sensor over many tasks, and the partial aggregate
runs before the shuffle, so the exchange carries one row per sensor-bucket and
map partition rather than raw readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.time import bucket_start
from meterflow.spec import METER_SPEC, RollupSpec

BUCKET = "_bucket"
_FIRST = "_first"
_LAST = "_last"
_ROWS = "_rows"


def _order(spec: RollupSpec) -> Column:
    # Struct comparison is lexicographic with null fields first, which is the
    # "ordered by TS, TS_RECV, srl, nulls first" rule for first and last.
    return F.struct(*[F.col(c) for c in spec.order])


def _first_fields(spec: RollupSpec) -> list[str]:
    return list(dict.fromkeys(list(spec.firsts) + [c for _, c in spec.deltas]))


def _last_fields(spec: RollupSpec) -> list[str]:
    return list(dict.fromkeys(list(spec.lasts) + [c for _, c in spec.deltas]))


def ordered_aggregates(spec: RollupSpec = METER_SPEC) -> list[Column]:
    """The first and last picks of a spec (they need the bucket's row order)."""
    order = _order(spec)
    out = []
    if _first_fields(spec):
        out.append(F.min_by(F.struct(*[F.col(c) for c in _first_fields(spec)]), order).alias(_FIRST))
    if _last_fields(spec):
        out.append(F.max_by(F.struct(*[F.col(c) for c in _last_fields(spec)]), order).alias(_LAST))
    return out


def plain_aggregates(spec: RollupSpec = METER_SPEC) -> list[Column]:
    """The row count and the means a spec needs (order-free, hash-aggregatable)."""
    needed = list(dict.fromkeys(list(spec.means) + [c for _, w, va in spec.ratios for c in (w, va)]))
    return [F.count(F.lit(1)).alias(_ROWS)] + [F.avg(F.col(c)).alias(f"_mean_{c}") for c in needed]


def rollup_aggregates(spec: RollupSpec = METER_SPEC) -> list[Column]:
    """Aggregate expressions of a spec, to be used after a ``groupBy``.

    They produce helper columns that :func:`rollup_projection` turns into the
    spec's output columns; batch and streaming rollups share both halves.
    """
    return ordered_aggregates(spec) + plain_aggregates(spec)


def rollup_projection(spec: RollupSpec = METER_SPEC) -> list[Column]:
    """Output columns of a spec, computed from :func:`rollup_aggregates`.

    The order is key, firsts, means, ratios, lasts, deltas, data_percent.
    """
    cols: list[Column] = [F.col(spec.key)]
    cols += [F.col(f"{_FIRST}.{c}").alias(c) for c in spec.firsts]
    cols += [F.col(f"_mean_{c}").alias(c) for c in spec.means]
    cols += [F.try_divide(F.col(f"_mean_{w}"), F.col(f"_mean_{va}")).alias(pf) for pf, w, va in spec.ratios]
    for c in spec.lasts:
        source = "FwdWh" if spec.legacy_counters and c.startswith("Fwd") else c
        cols.append(F.col(f"{_LAST}.{source}").alias(c))
    cols += [(F.col(f"{_LAST}.{c}") - F.col(f"{_FIRST}.{c}")).alias(out) for out, c in spec.deltas]
    cols.append((F.col(_ROWS) / F.lit(spec.expected_rows) * F.lit(100.0)).alias("data_percent"))
    return cols


def rollup(readings: DataFrame, spec: RollupSpec = METER_SPEC) -> DataFrame:
    """Roll readings up to one row per sensor and bucket (batch).

    Rows with a null device time or a null key are ignored; every other row
    counts, repeats included.  Buckets without readings produce no row.  The
    bucket start is the last column, ``ts``.

    The work is split in two aggregates over the same keys.  Means and counts
    run as a hash aggregate over the gauge columns.  First and last, which
    need an ordered pick, run as a sort aggregate over only the order and
    counter columns.  Both are keyed on the integer bucket index, so they
    come out hash-partitioned alike and are joined without another shuffle.
    Sorting nine columns instead of all twenty-nine is what makes this
    cheaper than one aggregate holding every formula.
    """
    rows = readings.where(F.col(spec.time).isNotNull() & F.col(spec.key).isNotNull()).withColumn(
        BUCKET, F.floor(F.col(spec.time) / F.lit(float(spec.width))).cast("bigint")
    )
    keys = [spec.key, BUCKET]
    sums = rows.groupBy(*keys).agg(*plain_aggregates(spec))
    ordered = ordered_aggregates(spec)
    joined = sums.join(rows.groupBy(*keys).agg(*ordered), keys, "inner") if ordered else sums
    start = (F.col(BUCKET) * F.lit(spec.width)).cast("double")
    return joined.select(*rollup_projection(spec), start.alias("ts"))


def _bucketed(readings: DataFrame, spec: RollupSpec):
    rows = readings.where(F.col(spec.time).isNotNull())
    return rows.groupBy(F.col(spec.key), bucket_start(spec.time, spec.width).alias("ts"))


def gauge_means(readings: DataFrame, spec: RollupSpec = METER_SPEC) -> DataFrame:
    """Per sensor and bucket, the mean of each gauge over its non-null values."""
    return _bucketed(readings, spec).agg(*[F.avg(c).alias(c) for c in spec.means])


def bucket_first(readings: DataFrame, spec: RollupSpec = METER_SPEC) -> DataFrame:
    """Per sensor and bucket, the first row's values of ``spec.firsts``, nulls kept."""
    first = F.min_by(F.struct(*[F.col(c) for c in spec.firsts]), _order(spec)).alias(_FIRST)
    return _bucketed(readings, spec).agg(first).select(
        spec.key, "ts", *[F.col(f"{_FIRST}.{c}").alias(c) for c in spec.firsts]
    )


def bucket_last(readings: DataFrame, spec: RollupSpec = METER_SPEC,
                columns: tuple[str, ...] = ("TS_RECV", "FwdWh", "FwdVAh", "FwdVARhR", "FwdVARhC")) -> DataFrame:
    """Per sensor and bucket, the last row's values of ``columns``, nulls kept."""
    last = F.max_by(F.struct(*[F.col(c) for c in columns]), _order(spec)).alias(_LAST)
    return _bucketed(readings, spec).agg(last).select(
        spec.key, "ts", *[F.col(f"{_LAST}.{c}").alias(c) for c in columns]
    )


def power_factor(readings: DataFrame, spec: RollupSpec = METER_SPEC) -> DataFrame:
    """Per sensor and bucket, each power factor as mean real over mean apparent power.

    Null when either mean is null or the apparent-power mean is zero; values
    outside [-1, 1] are kept as the data gives them.
    """
    return _bucketed(readings, spec).agg(
        *[F.try_divide(F.avg(w), F.avg(va)).alias(pf) for pf, w, va in spec.ratios]
    )


def energy_delta(readings: DataFrame, spec: RollupSpec = METER_SPEC) -> DataFrame:
    """Per sensor and bucket, last minus first value of each delta counter."""
    order = _order(spec)
    counters = [c for _, c in spec.deltas]
    agg = _bucketed(readings, spec).agg(
        F.min_by(F.struct(*counters), order).alias(_FIRST),
        F.max_by(F.struct(*counters), order).alias(_LAST),
    )
    return agg.select(
        spec.key, "ts",
        *[(F.col(f"{_LAST}.{c}") - F.col(f"{_FIRST}.{c}")).alias(out) for out, c in spec.deltas],
    )


def completeness(readings: DataFrame, spec: RollupSpec = METER_SPEC) -> DataFrame:
    """Per sensor and bucket, rows received as a percentage of rows expected.

    Repeats count, so the value can pass 100; it is not capped.
    """
    return _bucketed(readings, spec).agg(
        (F.count(F.lit(1)) / F.lit(spec.expected_rows) * F.lit(100.0)).alias("data_percent")
    )


def nonempty_buckets(readings: DataFrame, spec: RollupSpec = METER_SPEC) -> DataFrame:
    """The sensor buckets holding at least one reading, with their row count."""
    return _bucketed(readings, spec).agg(F.count(F.lit(1)).alias("rows"))


def mean_power(readings: DataFrame, column: str = "W") -> DataFrame:
    """One row: the mean of ``column`` over the whole input (null when empty)."""
    return readings.agg(F.avg(column).alias(column))
