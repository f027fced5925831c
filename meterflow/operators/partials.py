"""Rollups in parts that can be merged, so that new readings join old ones without these being read again.

A partial rollup keeps, for each group, what every formula of a
:class:`~meterflow.spec.RollupSpec` needs: the number of rows, each gauge's sum
and number of values, and the first and last row.  Merging the parts of a group
gives what one pass over all its readings would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.operators.rollup import _FIRST, _LAST, _ROWS, _first_fields, _last_fields, rollup_projection
from meterflow.spec import METER_SPEC, RollupSpec


def _gauges(spec: RollupSpec) -> list[str]:
    return list(dict.fromkeys([*spec.means, *(c for _, w, va in spec.ratios for c in (w, va))]))


def _grouped(rows: DataFrame, keys: list[str], sums: list[Column], ends: list[Column]) -> DataFrame:
    # Sums run as a hash aggregate, first and last rows as a sort aggregate over their few columns.
    return rows.groupBy(*keys).agg(*sums).join(rows.groupBy(*keys).agg(*ends), keys)


def partial_rollup(readings: DataFrame, keys: list[str], spec: RollupSpec = METER_SPEC) -> DataFrame:
    """The readings of each group of ``keys``, which must not be null, as one mergeable row."""
    sums = [F.count(F.lit(1)).alias(_ROWS)]
    for c in _gauges(spec):
        sums += [F.sum(c).alias(f"_sum_{c}"), F.count(c).alias(f"_n_{c}")]
    first, last = (F.struct(*dict.fromkeys([*spec.order, *fields])) for fields in (_first_fields(spec), _last_fields(spec)))
    return _grouped(readings, keys, sums, [F.min(first).alias(_FIRST), F.max(last).alias(_LAST)])


def merge_partials(parts: DataFrame, keys: list[str], spec: RollupSpec = METER_SPEC) -> DataFrame:
    """Rows of :func:`partial_rollup` merged into one for each group of ``keys``."""
    names = [_ROWS, *(f"_{kind}_{c}" for c in _gauges(spec) for kind in ("sum", "n"))]
    return _grouped(parts, keys, [F.sum(c).alias(c) for c in names], [F.min(_FIRST).alias(_FIRST), F.max(_LAST).alias(_LAST)])


def finish_partials(parts: DataFrame, seconds: Column, *others: Column, spec: RollupSpec = METER_SPEC) -> DataFrame:
    """The rollup columns of merged rows whose groups span ``seconds``, after the columns ``others``."""
    means = {f"_mean_{c}": F.try_divide(F.col(f"_sum_{c}"), F.col(f"_n_{c}")) for c in _gauges(spec)}
    percent = (F.col(_ROWS) / (seconds * F.lit(spec.rows_per_second)) * F.lit(100.0)).alias("data_percent")
    return parts.withColumns(means).select(*others, *rollup_projection(spec)[:-1], percent)
