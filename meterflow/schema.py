"""Column layouts of the tables the library reads and writes.

Readings are the raw once-a-second frames of a three-phase meter; rollups are
one row per sensor and time bucket.  Names follow the meter's own field names.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 35 payload fields in the order a meter sends them: serial, device time,
# then the 33 measures (totals, phase 1, phase 2, phase 3, energy counters).
PAYLOAD_FIELDS = [
    "srl", "TS",
    "VA", "W", "VAR", "PF", "VLL", "VLN", "A", "F",
    "VA1", "W1", "VAR1", "PF1", "V12", "V1", "A1",
    "VA2", "W2", "VAR2", "PF2", "V23", "V2", "A2",
    "VA3", "W3", "VAR3", "PF3", "V31", "V3", "A3",
    "FwdVAh", "FwdWh", "FwdVARhR", "FwdVARhC",
]

# A stored reading: sensor id and arrival time, then the payload fields.
READINGS_COLUMNS = ["sensor_id", "TS_RECV"] + PAYLOAD_FIELDS

READINGS_SCHEMA = StructType(
    [StructField("sensor_id", StringType(), False), StructField("TS_RECV", DoubleType(), False)]
    + [StructField(c, DoubleType(), True) for c in PAYLOAD_FIELDS]
)

# A bare payload as the micro-batch monitor sees it: device time is "timestamp".
BARE_PAYLOAD_COLUMNS = ["srl", "timestamp"] + PAYLOAD_FIELDS[2:]

# The 20 gauges rolled up as plain means, in rollup column order.
GAUGES = [
    "F", "W", "W1", "W2", "W3", "V1", "V2", "V3", "A", "A1", "A2", "A3",
    "VAR", "VAR1", "VAR2", "VAR3", "VA", "VA1", "VA2", "VA3",
]

# Power factor columns and the (real, apparent) power pair each is the ratio of.
POWER_FACTORS = [("PF", "W", "VA"), ("PF1", "W1", "VA1"), ("PF2", "W2", "VA2"), ("PF3", "W3", "VA3")]

# Cumulative energy counters, in the order the rollup table stores them.
COUNTERS = ["FwdVAh", "FwdVARhC", "FwdVARhR", "FwdWh"]

# The 34 columns of a rollup row; "ts" is the bucket start in epoch seconds.
ROLLUP_COLUMNS = (
    ["sensor_id", "srl"] + GAUGES + [pf for pf, _, _ in POWER_FACTORS]
    + ["TS_RECV"] + COUNTERS + ["delta_FwdWh", "data_percent", "ts"]
)

ROLLUP_SCHEMA = StructType(
    [StructField("sensor_id", StringType(), False)]
    + [StructField(c, DoubleType(), True) for c in ROLLUP_COLUMNS[1:]]
)

# Messages as a Kafka source delivers them.
FEED_SCHEMA = StructType([
    StructField("key", BinaryType(), True),
    StructField("value", BinaryType(), True),
    StructField("topic", StringType(), True),
    StructField("partition", IntegerType(), True),
    StructField("offset", LongType(), True),
    StructField("timestamp", TimestampType(), True),
    StructField("timestampType", IntegerType(), True),
])

# Fetched catalog pages: each body is a JSON array of sensor records.
CATALOG_PAGES_SCHEMA = StructType([
    StructField("page_id", LongType(), True),
    StructField("fetched_at", TimestampType(), True),
    StructField("body", StringType(), True),
])
