"""Convert message broker records, from Spark's Kafka source or an archive, to messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicegate.functions.content import decode_content
from sluicegate.sources.envelope import as_messages

RECORD_KEY = ("topic", "partition", "offset")
HEADERS_DDL = "array<struct<key:string,value:binary>>"


def as_kafka_records(archive: DataFrame) -> DataFrame:
    """Rename the columns of archived topic records to match Spark's Kafka source schema."""
    return archive.selectExpr(
        "record_key as key",
        "record_value as value",
        "topic",
        "partition_no as partition",
        "offset_no as offset",
        "produced_at as timestamp",
        f"cast(headers as {HEADERS_DDL}) as headers",
    )


def _sort_headers_by_key(headers: Column) -> Column:
    """Drop headers with a null key and sort the rest by key, then by original position."""
    indexed_headers = F.transform(
        headers,
        lambda header, position: F.struct(
            header["key"].alias("key"),
            position.alias("position"),
            header["value"].alias("value"),
        ),
    )
    return F.sort_array(
        F.filter(indexed_headers, lambda header: header["key"].isNotNull())
    )


def _headers_to_attributes(sorted_headers: Column) -> Column:
    deduplicated_headers = F.filter(
        sorted_headers,
        lambda header, index: ~header["key"].eqNullSafe(
            F.get(sorted_headers, index + 1)["key"]
        ),
    )
    entries = F.transform(
        deduplicated_headers, lambda h: F.struct(h["key"], decode_content(h["value"]))
    )
    return F.coalesce(
        F.map_from_entries(entries), F.create_map().cast("map<string,string>")
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert each Kafka record to a message identified by its topic, partition and offset.

    Each topic partition maps to one ``stream_id``. Headers become attributes sorted by key,
    keeping the last value for duplicate keys.
    """
    headers = (
        F.col("headers")
        if "headers" in records_df.columns
        else F.lit(None).cast(HEADERS_DDL)
    )
    topic_partition = F.concat_ws("/", "topic", "partition")
    return as_messages(
        records_df.withColumn("headers", _sort_headers_by_key(headers)),
        *RECORD_KEY,
        record_id=F.concat_ws("/", topic_partition, "offset"),
        stream_id=topic_partition,
        arrived_at=F.col("timestamp"),
        content=F.col("value"),
        attributes=_headers_to_attributes(F.col("headers")),
    )
