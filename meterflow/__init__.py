"""meterflow: sensor telemetry rollups on Apache Spark.

Turns once-a-second readings of three-phase electricity meters into
per-sensor bucket summaries (mean load, voltage and current, power factor,
closing energy counters and their deltas, data completeness), in batch
backfills and in live event-time windows, from one rollup definition.
"""

from meterflow.operators.rollup import rollup
from meterflow.spec import METER_SPEC, RollupSpec, spec_for

__all__ = ["METER_SPEC", "RollupSpec", "rollup", "spec_for"]
