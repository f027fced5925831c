"""Column expressions: time arithmetic, payload parsing and catalog naming."""

from meterflow.functions.catalog import sensor_family, topic_path
from meterflow.functions.time import (
    arrival_epoch,
    bucket_start,
    civil_fields,
    civil_to_epoch,
    epoch_to_text,
    epoch_to_timestamp,
    utc_day,
)

__all__ = [
    "arrival_epoch",
    "bucket_start",
    "civil_fields",
    "civil_to_epoch",
    "epoch_to_text",
    "epoch_to_timestamp",
    "sensor_family",
    "topic_path",
    "utc_day",
]
