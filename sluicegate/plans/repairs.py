"""Jobs that triage and replay dead letters and remove duplicates. Writes go to a table copy."""

from pyspark.sql import DataFrame, SparkSession

from sluicegate.operators import damage, dead_letters
from sluicegate.operators.validation import validate
from sluicegate.plans.inputs import (
    copy_table,
    resolve_output_dir,
    read_table,
    read_tables,
)
from sluicegate.schemas import SECURITY_EVENTS
from sluicegate.sinks import maintenance
from sluicegate.sinks.sink import Sink


def dead_letter_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize dead letters by day and failure reason, and count those that are now replayable."""
    return dead_letters.summarize_dead_letters(
        read_table(spark, data_dir, "dead_letters"), SECURITY_EVENTS
    )


def sample_dead_letters(
    spark: SparkSession, data_dir: str, size: int = 20, preview_length: int = 200
) -> DataFrame:
    """Return a deterministic sample of dead letters per diagnosis for manual review."""
    dead_letters_df = read_table(spark, data_dir, "dead_letters")
    return dead_letters.sample_by_diagnosis(
        dead_letters_df, SECURITY_EVENTS, size, preview_length
    )


def cluster_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group dead letters by defect type so that bugs can be fixed one at a time."""
    return damage.summarize_defects(
        read_table(spark, data_dir, "dead_letters"), SECURITY_EVENTS
    )


def replay_dead_letters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_columns: tuple[str, ...] = ("region", "trace_id"),
) -> DataFrame:
    """Add string columns to the event table, replay the dead letters and report each outcome."""
    base_dir = resolve_output_dir(spark, output_dir)
    dead_letters_df, events = read_tables(
        spark, data_dir, "dead_letters", "security_events"
    )
    target = copy_table(events, f"{base_dir}/target")
    sink = Sink.with_stores_in(spark, base_dir, target, audit=False)
    if not sink.dead_letters.exists():
        # These dead letters were stored without a reason, so derive it from the current schema.
        validated = validate(
            dead_letters_df.dropDuplicates(["record_id"]), SECURITY_EVENTS
        )
        copy_table(validated.drop("row", "unknown_fields"), sink.dead_letters.path)

    target.add_columns(", ".join(f"{name} string" for name in new_columns))
    return maintenance.replay_dead_letters(sink).selectExpr(
        "record_id",
        "reason_before",
        "reason as reason_after",
        "route",
        *(f"row.{name}" for name in new_columns),
    )


def dedupe_security_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the event table and return each row with its original number of copies."""
    events = read_table(spark, data_dir, "security_events")
    table = copy_table(events, f"{resolve_output_dir(spark, output_dir)}/target")
    return maintenance.remove_duplicates(table)
