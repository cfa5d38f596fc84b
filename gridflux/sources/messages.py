"""Broker records: decoding JSON messages into typed rows, rejects with reasons, and encoding.

Landed records have the broker's columns (``key``, ``value`` bytes, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``); the same code
reads them from files or from a Kafka source, batch or streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from gridflux.functions.grid import sensor_of

SENSOR_TOPIC = "grid.sensor.readings"
POWER_TOPIC = "grid.power.generation"
DEMAND_TOPIC = "grid.power.demand"
ALERT_TOPIC = "grid.alerts"

# Retention of each topic, in days, as the broker configuration sets it.
RETENTION_DAYS = {SENSOR_TOPIC: 7, POWER_TOPIC: 7, DEMAND_TOPIC: 7, ALERT_TOPIC: 30}

CORRUPT = "_corrupt_record"

SENSOR_MESSAGE = StructType(
    [
        StructField("time", StringType()),
        StructField("sensor_id", StringType()),
        StructField("station_id", StringType()),
        StructField("station_name", StringType()),
        StructField("reading_type", StringType()),
        StructField("value", DoubleType()),
        StructField("unit", StringType()),
        StructField("quality_flag", IntegerType()),
    ]
)

POWER_MESSAGE = StructType(
    [
        StructField("time", StringType()),
        StructField("station_id", StringType()),
        StructField("station_name", StringType()),
        StructField("station_type", StringType()),
        StructField("generation_mw", DoubleType()),
        StructField("capacity_mw", DoubleType()),
        StructField("capacity_factor", DoubleType()),
    ]
)

MESSAGE_SCHEMAS = {SENSOR_TOPIC: SENSOR_MESSAGE, POWER_TOPIC: POWER_MESSAGE}

# ISO-8601 date-time with a mandatory UTC offset.
ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$"


def _with_corrupt(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(CORRUPT, StringType())])


def parse_messages(records: DataFrame, schema: StructType) -> DataFrame:
    """Add ``_text`` (value as a string), ``m`` (the parsed message) and ``_keys`` (its field names).

    Parsing is permissive: a field of the wrong JSON type leaves the raw record
    in ``m._corrupt_record`` instead of failing the job.
    """
    text = F.col("value").cast(StringType())
    opts = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT,
        "allowNonNumericNumbers": "false",
        "allowSingleQuotes": "false",
    }
    return (
        records.withColumn("_text", text)
        .withColumn("m", F.from_json(F.col("_text"), _with_corrupt(schema), opts))
        .withColumn("_keys", F.json_object_keys(F.col("_text")))
    )


def event_time(text: str | Column = "m.time") -> Column:
    """The UTC instant of an ISO-8601 string with offset; NULL if it does not match."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(ISO_WITH_OFFSET), F.try_to_timestamp(t))


def reject_reason(topic: str) -> Column:
    """The first reason a parsed record cannot be decoded, or NULL when it can.

    An object that names a field twice says two things at once and counts as ``bad_json``.
    """
    value = F.col("value")
    text = F.col("_text")
    m_time = F.col("m.time")
    if topic == SENSOR_TOPIC:
        missing = (
            m_time.isNull()
            | (F.col("m.sensor_id").isNull() & F.col("m.station_id").isNull())
            | F.col("m.reading_type").isNull()
        )
    else:
        missing = m_time.isNull() | F.col("m.station_id").isNull()
    bad_field = F.col(f"m.{CORRUPT}").isNotNull() | (m_time.isNotNull() & event_time().isNull())
    # JSON readers stop after the first value; as a field of an object, only exactly one value parses.
    wrapped = F.concat(F.lit('{"v":'), text, F.lit(',"end":1}'))
    single = F.try_parse_json(wrapped).isNotNull() & (F.json_object_keys(wrapped) == F.array(F.lit("v"), F.lit("end")))
    return (
        F.when(value.isNull() | (F.octet_length(value) == 0), F.lit("empty"))
        .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
        .when(F.col("_keys").isNull() | ~F.coalesce(single, F.lit(False)), F.lit("bad_json"))
        .when(bad_field, F.lit("bad_field"))
        .when(missing, F.lit("missing_field"))
    )


def decode(records: DataFrame, topic: str) -> DataFrame:
    """Records of ``topic`` parsed against its message schema, with ``reason`` (NULL when decodable)."""
    parsed = parse_messages(records.where(F.col("topic") == topic), MESSAGE_SCHEMAS[topic])
    return parsed.withColumn("reason", reject_reason(topic))


def message_rejects(records: DataFrame) -> DataFrame:
    """Records of the sensor and power topics that cannot be decoded, each with one reason."""
    parts = [
        decode(records, t).where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason")
        for t in (SENSOR_TOPIC, POWER_TOPIC)
    ]
    return parts[0].unionByName(parts[1])


def unified_feed(records: DataFrame) -> DataFrame:
    """Every decodable record of both topics, labelled by sensor id when present, else station id."""
    sensor = decode(records, SENSOR_TOPIC).where(F.col("reason").isNull()).select(
        "topic", "partition", "offset", "timestamp", F.lit("sensor").alias("kind"), event_time().alias("time"),
        F.col("m.station_id").alias("station_id"),
        F.coalesce(F.col("m.sensor_id"), F.col("m.station_id")).alias("label"),
    )
    power = decode(records, POWER_TOPIC).where(F.col("reason").isNull()).select(
        "topic", "partition", "offset", "timestamp", F.lit("power").alias("kind"), event_time().alias("time"),
        F.col("m.station_id").alias("station_id"), F.col("m.station_id").alias("label"),
    )
    return sensor.unionByName(power)


def sensor_fields() -> list[Column]:
    """A decoded sensor message as the columns of a raw reading, with its place at the broker.

    A missing sensor id becomes ``<station_id>-<READING_TYPE>``; location takes the
    station name; an absent quality flag is 0 while an explicit null stays NULL.
    """
    flag_present = F.array_contains(F.col("_keys"), F.lit("quality_flag"))
    return [
        event_time().alias("time"),
        F.coalesce(F.col("m.sensor_id"), sensor_of("m.station_id", "m.reading_type")).alias("sensor_id"),
        F.col("m.station_name").alias("location"),
        F.col("m.reading_type").alias("reading_type"),
        F.col("m.value").alias("value"),
        F.col("m.unit").alias("unit"),
        F.when(flag_present, F.col("m.quality_flag")).otherwise(F.lit(0)).alias("quality_flag"),
        F.col("m.station_id").alias("station_id"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    ]


def to_sensor_readings(decoded: DataFrame) -> DataFrame:
    """Decodable sensor messages as raw reading rows (see ``sensor_fields``)."""
    return decoded.where(F.col("reason").isNull()).select(*sensor_fields())


def to_power_generation(decoded: DataFrame) -> DataFrame:
    """Decodable power messages as raw generation rows, deriving whichever of output and
    capacity factor is missing (rounded half away from zero to 2 and 4 places); supplied
    values are never changed."""
    gen, cap, cf = F.col("m.generation_mw"), F.col("m.capacity_mw"), F.col("m.capacity_factor")
    derived_gen = F.round(cap * cf, 2)
    derived_cf = F.when(cap != 0, F.round(gen / cap, 4))
    return decoded.where(F.col("reason").isNull()).select(
        event_time().alias("time"),
        F.col("m.station_id").alias("station_id"),
        F.coalesce(gen, derived_gen).alias("generation_mw"),
        F.coalesce(cf, derived_cf).alias("capacity_factor"),
        F.col("m.station_type").alias("fuel_type"),
        F.lit(None).cast(DoubleType()).alias("emissions_tons"),
        cap.alias("capacity_mw"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    )


ISO_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def encode_messages(df: DataFrame, topic: str, key_col: str | None = None) -> DataFrame:
    """One UTF-8 JSON message per row (``topic``, ``key``, ``value``), ready for a topic or file sink.

    Every column becomes a field: timestamps as UTC ISO-8601 with six fraction
    digits and ``+00:00``, NULLs as JSON null (never omitted), NaN as null, doubles
    in their shortest exact form. ``key_col`` (optional) becomes the UTF-8 key,
    so a broker keeps one key's messages in order.
    """
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "timestamp":
            c = F.date_format(c, ISO_MICROS_FORMAT)
        elif f.dataType.typeName() in ("double", "float"):
            c = F.when(~F.isnan(c), c)
        fields.append(c.alias(f.name))
    value = F.encode(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), "UTF-8")
    key = F.encode(F.col(key_col).cast("string"), "UTF-8") if key_col else F.lit(None).cast("binary")
    return df.select(F.lit(topic).alias("topic"), key.alias("key"), value.alias("value"))


def encode_readings(readings: DataFrame, topic: str = SENSOR_TOPIC, key_col: str | None = None) -> DataFrame:
    """Sensor-topic messages for raw readings: the table row plus the station id and name."""
    from gridflux.functions.grid import station_of

    body = readings.select(
        "time",
        "sensor_id",
        station_of("sensor_id").alias("station_id"),
        F.col("location").alias("station_name"),
        "reading_type",
        "value",
        "unit",
        "quality_flag",
    )
    return encode_messages(body, topic, key_col)


def encode_power(generation: DataFrame, stations: DataFrame, topic: str = POWER_TOPIC) -> DataFrame:
    """Power-topic messages for generation rows, with the station's name, type and capacity."""
    from gridflux.operators.joins import bounded_broadcast

    dim = stations.select("station_id", "station_name", "station_type", "capacity_mw")
    body = generation.join(bounded_broadcast(dim), "station_id", "left").select(
        "time", "station_id", "station_name", "station_type", "generation_mw", "capacity_mw", "capacity_factor"
    )
    return encode_messages(body, topic)


def decode_power(records: DataFrame) -> DataFrame:
    """Published power messages as typed rows, one column per field."""
    message = F.from_json(F.col("value").cast("string"), POWER_MESSAGE)
    fields = [f"m.{name}" for name in POWER_MESSAGE.fieldNames() if name != "time"]
    return records.select(message.alias("m")).select(event_time().alias("time"), *fields)


def retention_filter(records: DataFrame, as_of, retention_days: dict[str, int] | None = None) -> DataFrame:
    """Keep records whose broker timestamp is within their topic's retention before ``as_of``;
    topics without a retention are kept. The small topic→TTL map is inlined as a CASE."""
    days = RETENTION_DAYS if retention_days is None else retention_days
    ttl = None
    for t, d in days.items():
        ttl = (F.when(F.col("topic") == t, F.lit(d)) if ttl is None else ttl.when(F.col("topic") == t, F.lit(d)))
    cutoff = F.lit(as_of).cast("timestamp") - F.make_dt_interval(ttl)
    return records.where(ttl.isNull() | (F.col("timestamp") >= cutoff))


def field_types(records: DataFrame) -> DataFrame:
    """Which top-level fields and JSON types the messages of each topic carry, how often, and since when.

    Only records holding exactly one JSON object count; one that names a field twice is left out.
    """
    text = F.col("value").cast(StringType())
    # as a field of an object, only exactly one value parses
    wrapped = F.concat(F.lit('{"v":'), text, F.lit(',"end":1}'))
    message = F.when(
        F.is_valid_utf8(text) & (F.json_object_keys(wrapped) == F.array(F.lit("v"), F.lit("end"))),
        F.try_variant_get(F.try_parse_json(wrapped), "$.v", "variant"),
    )
    parsed = records.select("topic", "timestamp", message.alias("message")).where(
        F.schema_of_variant("message").startswith("OBJECT")
    )
    fields = parsed.lateralJoin(records.sparkSession.tvf.variant_explode_outer(F.col("message").outer()))
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    json_type = (
        F.when(kind.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(kind))
        .when(kind == "VOID", "null").otherwise("number")
    )
    counted = fields.groupBy("topic", F.col("key").alias("field"), json_type.alias("json_type")).agg(
        F.count("*").alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("messages"),  # each message has one first field
    )
    used = F.sum("messages").over(Window.partitionBy("topic"))
    return counted.withColumn("share", F.col("records") / used).where("field is not null").select(
        "topic", "field", "json_type", "records", "share", "first_seen", "last_seen"
    )
