"""Diagnose dead letters that were stored without a failure reason."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluicegate.functions.content import decode_content
from sluicegate.functions.times import to_utc_date
from sluicegate.operators.validation import validate
from sluicegate.session import materialize
from sluicegate.settings import DEFAULT_SETTINGS, IngestSettings

# Diagnosis for a valid record that was dead-lettered by a batch failure or a permission error.
REPLAYABLE = "replayable"


def diagnose_dead_letters(
    dead_letters: DataFrame,
    schema: StructType,
    settings: IngestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Revalidate against ``schema`` and add ``diagnosis``: the first error, or ``replayable``."""
    validated = validate(dead_letters.drop("reason", "bad_fields"), schema, settings)
    return validated.withColumn("diagnosis", F.coalesce("reason", F.lit(REPLAYABLE)))


def summarize_dead_letters(dead_letters: DataFrame, schema: StructType) -> DataFrame:
    """Count records, bytes and streams per day and diagnosis, and report the most affected stream."""
    group_cols = ["failed_day", "diagnosis"]
    return (
        diagnose_dead_letters(dead_letters, schema)
        .withColumn("failed_day", to_utc_date(F.col("failed_at")))
        .select("record_id", "stream_id", "size_bytes", *group_cols)
        .distinct()
        .groupBy(*group_cols, "stream_id")
        .agg(F.count("*").alias("n"), F.sum("size_bytes").alias("n_bytes"))
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("n_letters"),
            F.sum("n_bytes").alias("n_bytes"),
            F.count("*").alias("n_lanes"),
            F.expr("min_by(stream_id, struct(-n, stream_id)) as worst_stream_id"),
        )
    )


def sample_by_diagnosis(
    dead_letters: DataFrame, schema: StructType, sample_size: int, preview_length: int
) -> DataFrame:
    """Sample the ``sample_size`` dead letters with the lowest id hashes for each diagnosis.

    The sample is independent of row order and only changes when new records displace existing
    ones. Each task emits at most its local top ``sample_size`` rows per diagnosis, and content is
    joined back only for the sampled records.
    """
    diagnosed = materialize(
        diagnose_dead_letters(dead_letters, schema)
        .select("record_id", "diagnosis")
        .distinct(),
        "diagnoses",
    )
    id_hash = F.sha2(F.col("record_id").cast("string"), 256)
    rank_window = Window.partitionBy("diagnosis").orderBy(id_hash)
    group_sizes = diagnosed.groupBy("diagnosis").agg(F.count("*").alias("n_in_group"))
    sampled = (
        diagnosed.withColumn("sample_rank", F.row_number().over(rank_window))
        .filter(F.col("sample_rank") <= sample_size)
        .join(group_sizes, "diagnosis")
    )
    preview = F.substring(decode_content(F.col("content")), 1, preview_length).alias(
        "preview"
    )
    # There are at most eight diagnoses, so at most 8 * `sample_size` rows are broadcast.
    return (
        dead_letters.join(F.broadcast(sampled), "record_id")
        .select("record_id", "diagnosis", "sample_rank", "n_in_group", preview)
        .distinct()
    )
