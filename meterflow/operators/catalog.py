"""The sensor catalog: from fetched JSON pages to one current record per sensor.

The catalog is the concatenation of all pages in ``page_id`` order, each
page's array in its own order.  A sensor registered twice has moved, and its
later record is current.  Records missing a required field are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.catalog import sensor_family, topic_path

# Every field is read as text: a JSON number keeps its literal spelling, so a
# channel written as 3 or as "3" reads the same, and text stays verbatim.
_RECORD = "struct<sensor_id:string,location:string,channel:string,mac_id:string>"

REQUIRED = ("sensor_id", "location", "channel", "mac_id")


def _integer(text):
    t = F.regexp_replace(text, r"^\s+|\s+\z", "")
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("int"))


def catalog_records(pages: DataFrame) -> DataFrame:
    """One row per JSON record: ``page_id``, 0-based ``pos`` and the four fields.

    Missing or null fields are null; ``channel`` is an integer or null when it
    is not one.  Extra keys are ignored.  A body that is not a whole JSON array,
    for example one cut off in transit, is an error: its sensors would
    otherwise be taken for unknown ones.  A page without a body has no records.
    The array is split into elements before each is
    read as a record, so one malformed element becomes one incomplete record
    instead of hiding the rest of its page.
    """
    array = F.from_json("body", "array<string>")
    damaged = F.raise_error(F.concat(F.lit("catalog page "), F.col("page_id").cast("string"), F.lit(" is not a JSON array"))).cast("array<string>")
    elements = pages.select(
        "page_id", F.posexplode(F.when(F.col("body").isNotNull() & array.isNull(), damaged).otherwise(array)).alias("pos", "raw")
    )
    exploded = elements.select("page_id", "pos", F.from_json("raw", _RECORD).alias("r"))
    return exploded.select(
        "page_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("r.sensor_id").alias("sensor_id"),
        F.col("r.location").alias("location"),
        _integer(F.col("r.channel")).alias("channel"),
        F.col("r.mac_id").alias("mac_id"),
    )


def _missing(records: DataFrame):
    expr = None
    for name in REQUIRED:
        cond = F.col(name).isNull()
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def catalog_rejects(records: DataFrame) -> DataFrame:
    """Records lacking a usable sensor_id, location, channel or mac_id.

    ``missing`` names the first such field in that order.
    """
    return (records.withColumn("missing", _missing(records))
            .where(F.col("missing").isNotNull())
            .select("page_id", "pos", "sensor_id", "missing"))


def accepted_records(records: DataFrame) -> DataFrame:
    """Complete records with their family and topic, in catalog order columns."""
    ok = records.where(
        F.col("sensor_id").isNotNull() & F.col("location").isNotNull()
        & F.col("channel").isNotNull() & F.col("mac_id").isNotNull()
    )
    fam = sensor_family("channel")
    return ok.withColumn("family", fam).withColumn(
        "topic", topic_path("location", "family", "mac_id")
    )


def catalog_load(records: DataFrame) -> DataFrame:
    """One current record per sensor: the last accepted one in catalog order."""
    acc = accepted_records(records)
    order = F.struct("page_id", "pos")
    latest = acc.groupBy("sensor_id").agg(
        F.max_by(F.struct("location", "channel", "mac_id", "family", "topic"), order).alias("c")
    )
    return latest.select(
        "sensor_id", "c.location", "c.channel", "c.mac_id", "c.family", "c.topic"
    )


def placements(records: DataFrame, pages: DataFrame) -> DataFrame:
    """Where each sensor stood ``since`` when, in epoch seconds: ``location`` and ``family``.

    At any time the last of its accepted records counts, in catalog order,
    whose page had been fetched by then.  Before that it is the first record,
    so a sensor's first row is since minus infinity.
    """
    order = F.struct("page_id", "pos")
    fetched = pages.select("page_id", (F.unix_micros("fetched_at") / F.lit(1e6)).alias("since"))
    known = accepted_records(records).join(fetched, "page_id").withColumn("record", F.struct(order.alias("order"), "location", "family"))
    first = known.groupBy("sensor_id").agg(F.lit(float("-inf")).alias("since"), F.min("record").alias("record"))
    steps = known.groupBy("sensor_id", "since").agg(F.max("record").alias("record"))
    by_then = F.max("record").over(Window.partitionBy("sensor_id").orderBy("since"))
    return first.unionByName(steps.withColumn("record", by_then)).select("sensor_id", "since", "record.location", "record.family")


def with_family(records: DataFrame) -> DataFrame:
    """Each record's family name from its channel (null channel, null family)."""
    return records.select("page_id", "pos", "channel", sensor_family("channel").alias("family"))


def with_topic(records: DataFrame) -> DataFrame:
    """Each record's message topic (null when a part is null)."""
    return records.select(
        "page_id", "pos",
        topic_path("location", sensor_family("channel"), "mac_id").alias("topic"),
    )


def sensor_moves(records: DataFrame) -> DataFrame:
    """Sensors registered more than once, with first and current location."""
    acc = accepted_records(records)
    order = F.struct("page_id", "pos")
    return (acc.groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min_by("location", order).alias("first_location"),
                 F.max_by(F.struct("location", "topic"), order).alias("cur"))
            .where(F.col("records") >= 2)
            .select("sensor_id", "records", "first_location",
                    F.col("cur.location").alias("current_location"),
                    F.col("cur.topic").alias("current_topic")))


def topic_collisions(catalog: DataFrame) -> DataFrame:
    """Topics that two or more current sensors would claim."""
    return (catalog.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("sensors"),
                 F.array_sort(F.collect_list("sensor_id")).alias("sensor_ids"))
            .where(F.col("sensors") >= 2))
