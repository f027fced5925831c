"""Naming rules of the sensor catalog."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Channel number -> sensor family; any other channel has the empty family.
FAMILIES = {1: "rish", 3: "sch", 5: "temp", 7: "dht"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sensor_family(channel: Column | str) -> Column:
    """Family name of a channel: rish, sch, temp, dht or ''. Null stays null."""
    ch = _col(channel)
    expr = F.when(ch.isNull(), F.lit(None).cast("string"))
    for number, name in FAMILIES.items():
        expr = expr.when(ch == number, F.lit(name))
    return expr.otherwise(F.lit(""))


def topic_path(location: Column | str, family: Column | str, mac_id: Column | str) -> Column:
    """Message topic ``data/<location>/<family>/<mac_id>``, text kept verbatim.

    Null when any part is null; an empty family leaves an empty segment.
    """
    return F.concat(
        F.lit("data/"), _col(location), F.lit("/"), _col(family), F.lit("/"), _col(mac_id)
    )
