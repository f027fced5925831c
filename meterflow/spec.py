"""Rollup definitions.

A :class:`RollupSpec` says how one family of sensors is rolled up: which column
keys a series, which holds device time, how rows are ordered inside a bucket,
how wide a bucket is, how many rows a second a healthy sensor sends, and which
measures are means, firsts and lasts.  Batch and streaming jobs evaluate the
same spec, so a formula changes in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from meterflow.schema import COUNTERS, GAUGES, POWER_FACTORS


@dataclass(frozen=True)
class RollupSpec:
    name: str
    key: str = "sensor_id"
    time: str = "TS"
    # Rows of a bucket are ordered by these columns, nulls first, to decide
    # which row is the first and which the last.
    order: tuple[str, ...] = ("TS", "TS_RECV", "srl")
    width: int = 60
    rows_per_second: float = 1.0
    means: tuple[str, ...] = tuple(GAUGES)
    ratios: tuple[tuple[str, str, str], ...] = tuple(POWER_FACTORS)
    firsts: tuple[str, ...] = ("srl",)
    lasts: tuple[str, ...] = ("TS_RECV",) + tuple(COUNTERS)
    # (output, counter): last minus first of the counter inside the bucket.
    deltas: tuple[tuple[str, str], ...] = (("delta_FwdWh", "FwdWh"),)
    # Replays the legacy formula found in older stored rows, in which every
    # energy counter of the rollup carried the closing FwdWh.
    legacy_counters: bool = False
    output: tuple[str, ...] = field(default=())

    @property
    def expected_rows(self) -> float:
        return self.width * self.rows_per_second

    def with_width(self, width: int) -> "RollupSpec":
        if width <= 0:
            raise ValueError(f"bucket width must be positive, got {width}")
        return replace(self, width=width)

    def with_rate(self, rows_per_second: float) -> "RollupSpec":
        if rows_per_second <= 0:
            raise ValueError(f"expected rate must be positive, got {rows_per_second}")
        return replace(self, rows_per_second=rows_per_second)

    def with_legacy_counters(self, on: bool = True) -> "RollupSpec":
        return replace(self, legacy_counters=on)


# The three-phase electricity meter, stored in tables named sch_3.
METER_SPEC = RollupSpec(name="sch_3")

SPECS: dict[str, RollupSpec] = {METER_SPEC.name: METER_SPEC}


def spec_for(table_name: str) -> RollupSpec:
    """The spec registered for a table name, compared ignoring case.

    Raises ``KeyError`` for an unknown name so that no job starts with an
    undefined formula list.
    """
    if table_name is None:
        raise KeyError("no rollup spec for a null table name")
    spec = SPECS.get(table_name.lower())
    if spec is None:
        known = ", ".join(sorted(SPECS))
        raise KeyError(f"no rollup spec for table {table_name!r}; known: {known}")
    return spec
