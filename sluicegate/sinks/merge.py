"""Idempotent ingestion: insert each record at most once, across retries and runs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicegate.operators.redelivery import first_attempts, repartition_for_dedup
from sluicegate.operators.routing import with_route
from sluicegate.operators.validation import validate
from sluicegate.outcomes import Route
from sluicegate.session import held, materialize
from sluicegate.settings import DEFAULT_SETTINGS, IngestSettings, SettingsError
from sluicegate.sinks.sink import Sink
from sluicegate.sinks.tables import Table, new_commit_id

ALREADY_DELIVERED = "already_delivered"
INSERTED = "inserted"

_STORE_FLAGS = ["receipted", "stored", "dead"]


def _get_processed_records(sink: Sink, receipts: Table) -> DataFrame:
    """Return the record ids processed by earlier runs, with flags for the tables containing them."""
    tables = {"receipted": receipts, "stored": sink.target}
    if sink.dead_letters.exists():
        tables["dead"] = sink.dead_letters
    id_dfs = [
        table.read().select("record_id", F.lit(name).alias("store"))
        for name, table in tables.items()
    ]
    flags = [F.max(F.col("store") == name).alias(name) for name in _STORE_FLAGS]
    return reduce(DataFrame.unionByName, id_dfs).groupBy("record_id").agg(*flags)


def merge_messages(
    messages: DataFrame,
    sink: Sink,
    receipts: Table,
    settings: IngestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Insert the records that have not been delivered yet, and add their ids to ``receipts``.

    The target stores ``record_id`` and is checked along with the receipts, so if a run crashes
    between the two writes, the next one completes it. Returns each record's ``outcome``:
    ``inserted``, ``already_delivered`` or its failure reason. Messages without a ``record_id`` are
    skipped.
    """
    if "record_id" not in sink.keep:
        raise SettingsError("Merging needs a sink whose target keeps record_id")
    keyed_messages = messages.filter("record_id is not null")
    records = (
        first_attempts(
            repartition_for_dedup(keyed_messages, "record_id"), count_as="n_copies"
        )
        .join(_get_processed_records(sink, receipts), "record_id", "left")
        .fillna(False, _STORE_FLAGS)
        .withColumn("reason", F.when(F.expr("receipted or stored"), ALREADY_DELIVERED))
    )
    validated = with_route(validate(records, sink.record_schema(), settings))
    is_new = F.expr("reason is null or not (receipted or stored or dead)")
    # Cache content only for the messages that will be written with it.
    content = F.when(is_new & (F.col("route") != Route.SUCCESS), F.col("content"))
    with held(validated.withColumn("content", content)) as cached:
        outcome = F.coalesce("reason", F.lit(INSERTED)).alias("outcome")
        report = materialize(
            cached.select("record_id", "attempt", "n_copies", outcome), "merge"
        )
        new_records = cached.filter(is_new)
        pending_receipts = cached.filter("reason is null or (stored and not receipted)")
        routed = sink.open(new_records.drop(*_STORE_FLAGS, "n_copies"))
        if not new_records.isEmpty():
            sink.store(routed, new_commit_id(), settings)
        if not pending_receipts.isEmpty():
            receipts.append(
                pending_receipts.select("record_id", F.now().alias("delivered_at"))
            )
    return report
