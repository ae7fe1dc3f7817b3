"""Reports on what producers send: how much of it fails, how it drifts and how late it is.

Content is reduced to a few small values before the first shuffle. Unless a report says otherwise
it counts each record once, by its first attempt.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluicegate.functions import times
from sluicegate.functions.coercion import restore_keys
from sluicegate.functions.content import (
    get_attribute,
    content_size,
    decode_content,
    guess_format,
    normalize_media_type,
)
from sluicegate.functions.json_text import get_marked_number_text
from sluicegate.operators.redelivery import first_attempts
from sluicegate.operators.screening import with_screen_reason
from sluicegate.operators.validation import parse_records, validate
from sluicegate.schemas import MESSAGE_KEY
from sluicegate.session import materialize
from sluicegate.settings import DEFAULT_SETTINGS, IngestSettings

JSON_MEDIA_TYPE = "application/json"

# The kind of JSON value that each type of the parser stands for.
JSON_VALUE_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "BIGINT": "integer",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "STRING": "string",
    "OBJECT": "object",
    "ARRAY": "array",
}

# Upper ends of the bands of lag, in rising order.
LAG_BUCKETS = {
    "ahead": 0,
    "under_minute": times.MICROS_PER_MINUTE,
    "under_hour": times.MICROS_PER_HOUR,
    "under_day": times.MICROS_PER_DAY,
}


def _select_first_attempts(messages: DataFrame, *columns: str | Column) -> DataFrame:
    return first_attempts(messages.select(*MESSAGE_KEY, *columns))


def _arrival_day() -> Column:
    return times.to_utc_date(F.col("arrived_at")).alias("arrival_day")


def reject_rates(
    messages: DataFrame, schema: StructType, settings: IngestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The share of records that fail, and their most frequent fault, per day and release."""
    release = ["arrival_day", "producer", "producer_version"]
    records = _select_first_attempts(
        validate(messages, schema, settings),
        _arrival_day(),
        get_attribute("producer").alias("producer"),
        get_attribute("producer.version").alias("producer_version"),
        "reason",
    )
    return (
        records.groupBy(*release, "reason")
        .agg(F.count("*").alias("n"))
        .groupBy(*release)
        .agg(
            F.sum("n").alias("n_messages"),
            F.expr("sum(if(reason is null, 0, n)) as n_failed"),
            F.expr("sum(if(reason is null, 0, n)) / sum(n) as failure_rate"),
            F.expr("min_by(reason, struct(reason is null, -n, reason)) as top_reason"),
        )
    )


def schema_drift(
    messages: DataFrame, schema: StructType, max_bytes: int = DEFAULT_SETTINGS.max_bytes
) -> DataFrame:
    """The keys that records carry and ``schema`` lacks, and what adding each would fix."""
    lenient = IngestSettings(max_bytes=max_bytes, unknown_fields="ignore")
    records = _select_first_attempts(
        validate(messages, schema, lenient),
        "stream_id",
        "arrived_at",
        get_attribute("producer").alias("producer"),
        "unknown_fields",
        F.expr("reason is null and size(unknown_fields) = 1 as fixed_alone"),
    )
    return (
        records.withColumn("field_name", F.explode("unknown_fields"))
        .groupBy("field_name")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("stream_id").alias("n_lanes"),
            F.count_if("fixed_alone").alias("n_fixed_alone"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
            F.expr("min_by(producer, struct(arrived_at, record_id)) as first_producer"),
        )
    )


def _json_value_types(fields: Column) -> Column:
    """What each top-level value was written as. Strings are not looked into, except for times."""
    kinds = F.create_map(*map(F.lit, chain.from_iterable(JSON_VALUE_TYPES.items())))

    def as_parsed(_: Column, value: Column) -> Column:
        parsed_type = F.regexp_extract(F.schema_of_variant(value), r"\A[A-Z]++", 0)
        return F.struct(kinds[parsed_type].alias("kind"), value.alias("value"))

    def as_written(key: Column, parsed: Column) -> Column:
        kind = parsed["kind"]
        text = parsed["value"].try_cast("string")
        # Beyond 64 bits the parser keeps integers like fractions; only the source tells them apart.
        huge = (kind == "number") & (F.abs(text.cast("double")) >= 2.0**63)
        source = F.from_json(decode_content(F.col("content")), "map<string,string>")[
            key
        ]
        marked = get_marked_number_text(parsed["value"])
        return (
            F.when(marked.rlike(r"\A-?\d+\z"), "integer")
            .when(marked.isNotNull(), "number")
            .when((kind == "string") & times.parse_timestamp(text).isNotNull(), "time")
            .when(huge & source.rlike(r"\A-?\d+\z"), "integer")
            .otherwise(kind)
        )

    return F.transform_values(F.transform_values(fields, as_parsed), as_written)


def field_profile(
    messages: DataFrame, max_bytes: int = DEFAULT_SETTINGS.max_bytes
) -> DataFrame:
    """How often each top-level key holds each kind of JSON value, among the well-formed objects."""
    objects = parse_records(with_screen_reason(messages, max_bytes))
    fields = restore_keys(F.col("json_fields"))
    records = _select_first_attempts(objects, _json_value_types(fields).alias("kinds"))
    # Each object adds one row without a field name, so the same pass also counts the objects.
    entries = F.concat(F.map_entries("kinds"), F.array(F.lit(None)))
    counts = materialize(
        records.filter("kinds is not null")
        .select(F.inline(entries).alias("field_name", "value_kind"))
        .groupBy("field_name", "value_kind")
        .agg(F.count("*").alias("n_values")),
        "field-counts",
    )
    n_objects = counts.filter("field_name is null").select("n_values").scalar()
    is_null = F.col("value_kind") == "null"
    most_frequent_first = (is_null, F.desc("n_values"), "value_kind")
    by_frequency = Window.partitionBy("field_name").orderBy(*most_frequent_first)
    return counts.filter("field_name is not null").withColumns(
        {
            "share": F.col("n_values") / n_objects,
            "is_main": (F.row_number().over(by_frequency) == 1) & ~is_null,
        }
    )


def media_type_audit(messages: DataFrame) -> DataFrame:
    """The declared media type against what the content looks like."""
    content = F.col("content")
    records = _select_first_attempts(
        messages,
        normalize_media_type(get_attribute("mime.type")).alias("declared"),
        guess_format(content).alias("looks_like"),
        content_size(content).alias("size_bytes"),
    )
    mislabeled = F.col("declared").eqNullSafe(JSON_MEDIA_TYPE) != (
        F.col("looks_like") == "json"
    )
    return (
        records.groupBy("declared", "looks_like")
        .agg(F.count("*").alias("n_messages"), F.sum("size_bytes").alias("n_bytes"))
        .withColumn("mislabeled", mislabeled)
    )


def event_time_lag(
    messages: DataFrame,
    schema: StructType,
    time_field: str,
    settings: IngestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Per arrival day, how long after ``time_field`` the sound records reached the queue."""
    records = _select_first_attempts(
        validate(messages, schema, settings),
        "arrived_at",
        F.expr("reason is null as sound"),
        F.col("row")[time_field].alias("happened_at"),
    ).filter("sound")
    lag = times.micros_between(F.col("happened_at"), F.col("arrived_at"))
    band = F.when(lag.isNull(), "unknown")
    for name, end in LAG_BUCKETS.items():
        band = band.when(lag < end, name)
    return records.groupBy(_arrival_day(), band.otherwise("older").alias("band")).agg(
        F.count("*").alias("n_events"),
        F.max(lag).alias("max_lag_us"),
        F.count_distinct(times.to_utc_date(F.col("happened_at"))).alias("n_event_days"),
    )
