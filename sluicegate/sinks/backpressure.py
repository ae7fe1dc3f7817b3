"""Ingest a backlog of any size in slices, with a fixed limit on in-flight data."""

from collections.abc import Iterator
from contextlib import nullcontext
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from sluicegate.filesystem import FileSystem
from sluicegate.functions.arithmetic import integer_divide
from sluicegate.functions.content import content_size
from sluicegate.functions.names import quoted_col
from sluicegate.functions.times import MICROS_PER_MINUTE
from sluicegate.operators.ordered import (
    SLICES_PER_TASK,
    has_hot_key,
    running_count,
    running_sum,
    with_running_aggregates,
)
from sluicegate.operators.validation import validate
from sluicegate.session import (
    Workspace,
    as_lookup_table,
    materialize,
    shuffle_partition_count,
)
from sluicegate.settings import DEFAULT_SETTINGS, IngestSettings, SettingsError
from sluicegate.sinks.sink import Sink
from sluicegate.sinks.tables import new_commit_id

_QUEUE_ORDER = ["arrived_at", "record_id", "attempt"]
_GROUP_KEY = ["stream_id", "_minute"]
_MESSAGE_COLUMNS = [*_QUEUE_ORDER, "_weight"]
# The slice lookup key. A group assigned as a whole has nulls for ``_MESSAGE_COLUMNS``.
_POSITION_KEY = [*_GROUP_KEY, *_MESSAGE_COLUMNS]
# Messages with a null arrival time sort first in the queue.
_INVALID_MINUTE = -(2**63)
# The columns that validation adds or overwrites.
_VALIDATION_COLUMNS = ["size_bytes", "reason", "unknown_fields", "bad_fields", "row"]
# Maximum number of files that the streams of one slice are spread across.
_FILES_PER_SLICE = 12


def assign_slices(
    messages: DataFrame, settings: IngestSettings, max_bytes: int
) -> DataFrame:
    """Add the ``wave`` and ``piece`` columns, which together identify each message's slice.

    A wave contains the next ``max_inflight`` messages of every stream and is split into pieces of
    at most ``max_bytes``. Oversized messages are never sent, so they count as zero bytes.

    Slice boundaries are computed from counts and sizes per *group* (the messages of one stream in
    one minute) and joined back, so content is shuffled only once. Individual messages are sorted
    only in minutes that may contain a boundary. Duplicates of a message are numbered, to tell them
    apart, only when they span a boundary.
    """
    if max_bytes <= settings.max_bytes:
        raise SettingsError("The bytes in flight must be more than the largest message")
    # A piece holds the messages that start within its byte budget, so leave room for the last one.
    byte_budget = max_bytes - settings.max_bytes
    size = content_size(F.col("content"))
    weight = F.when(size <= settings.max_bytes, size).otherwise(0)
    weighted = messages.withColumns(
        {"_weight": weight, "_minute": _arrival_minute(messages)}
    )

    groups = _summarize_groups(weighted, settings.max_inflight)
    minutes = _summarize_wave_minutes(groups, byte_budget)
    boundary_minutes = minutes.filter("piece is null").selectExpr(
        "_minute", "true as _is_cut"
    )
    boundary_minutes = materialize(boundary_minutes.distinct(), "cut-minutes")
    interior_minutes = minutes.join(boundary_minutes, "_minute", "left_anti")

    boundary_messages = weighted.join(boundary_minutes, "_minute", "left_semi")
    positions = _build_position_keys(
        boundary_messages, groups.join(boundary_minutes, "_minute", "left_semi")
    )
    is_skewed = has_hot_key(positions, "wave")
    position_slices = _cut(
        positions, interior_minutes, settings.max_inflight, byte_budget, is_skewed
    )

    in_one_slice = (F.min("wave") == F.max("wave")) & (F.min("piece") == F.max("piece"))
    slice_aggs = [
        F.when(in_one_slice, F.min(name)).alias(name) for name in ("wave", "piece")
    ]
    message_slices = position_slices.groupBy(*_POSITION_KEY).agg(*slice_aggs)
    group_slices = groups.join(interior_minutes, ["wave", "_minute"]).select(
        *_GROUP_KEY, "wave", "piece"
    )
    slice_lookup = message_slices.unionByName(group_slices, allowMissingColumns=True)
    slice_lookup = materialize(slice_lookup, "slice-of-ticket")
    join_key = ["_hash", "_ticket"]
    keyed = _with_join_key(
        weighted.join(boundary_minutes, "_minute", "left"), is_single="_is_cut"
    )
    assigned = keyed.drop("_is_cut").join(
        as_lookup_table(_with_join_key(slice_lookup).drop(*_POSITION_KEY)),
        join_key,
        "left",
    )
    ambiguous_keys = slice_lookup.filter("wave is null")
    if not ambiguous_keys.isEmpty():
        duplicates = _number_duplicates(
            _with_join_key(boundary_messages).join(
                _with_join_key(ambiguous_keys), join_key, "left_semi"
            ),
            is_skewed,
        )
        duplicate_slices = _number_duplicates(
            _with_join_key(position_slices)
            .drop(*_POSITION_KEY)
            .join(_with_join_key(ambiguous_keys), join_key, "left_semi"),
            is_skewed,
        )
        assigned = assigned.filter("wave is not null")
        assigned = assigned.unionByName(
            duplicates.join(duplicate_slices, [*join_key, "_copy"]).drop("_copy")
        )
    return assigned.drop(*join_key, "_weight", "_minute")


def _arrival_minute(messages: DataFrame) -> Column:
    """Return a minute bucket that is non-decreasing in queue order.

    All rows share one bucket if ``arrived_at`` is not a ``TimestampType`` column.
    """
    if messages.select("arrived_at").schema[0].dataType != TimestampType():
        return F.lit(0)
    minute = integer_divide(F.unix_micros("arrived_at"), MICROS_PER_MINUTE)
    return F.coalesce(minute, F.lit(_INVALID_MINUTE))


def _summarize_groups(weighted: DataFrame, max_inflight: int) -> DataFrame:
    """Compute each group's size in bytes, queue offset (``_ahead``), and first and last wave."""
    groups = weighted.groupBy(*_GROUP_KEY).agg(
        F.count("*").alias("_count"), F.sum("_weight").alias("_weight")
    )
    # No skew handling is needed: even a busy stream has only one row per minute here.
    running_aggs = {"_end": running_sum(F.col("_count"))}
    group_offsets = with_running_aggregates(
        groups, ["stream_id"], ["_minute"], running_aggs, split=False
    ).selectExpr(
        *_GROUP_KEY,
        "_weight",
        "_end - _count as _ahead",
        f"(_end - _count) div {max_inflight} as wave",
        f"(_end - 1) div {max_inflight} as _last_wave",
    )
    return materialize(group_offsets, "groups")


def _summarize_wave_minutes(groups: DataFrame, byte_budget: int) -> DataFrame:
    """Compute the size in bytes and the ``piece`` of each minute of a wave.

    ``piece`` is null if the minute may contain a slice boundary. A group that spans several waves
    contributes anywhere from none to all of its bytes to each, so a minute gets a piece only if the
    lower bound of its start offset and the upper bound of its end offset fall in the same one.
    """
    group_waves = groups.selectExpr(
        "_minute",
        "_weight",
        "wave = _last_wave as _is_whole",
        "explode(sequence(wave, _last_wave)) as _reached",
    )
    minutes = group_waves.groupBy(F.col("_reached").alias("wave"), "_minute").agg(
        F.bool_and("_is_whole").alias("_is_whole"),
        F.expr("sum(if(_is_whole, _weight, 0))").alias("_certain"),
        F.sum("_weight").alias("_weight"),
    )
    running_aggs = {
        "_least": running_sum(F.col("_certain")),
        "_most": running_sum(F.col("_weight")),
    }
    offset_bounds = with_running_aggregates(
        minutes, ["wave"], ["_minute"], running_aggs, split=False
    )
    min_piece = F.expr(f"(_least - _certain) div {byte_budget}")
    max_piece = F.expr(f"_most div {byte_budget}")
    piece = F.when(F.col("_is_whole") & (min_piece == max_piece), min_piece).alias(
        "piece"
    )
    return materialize(
        offset_bounds.select("wave", "_minute", "_weight", piece), "minutes"
    )


def _build_position_keys(boundary_messages: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each message's position key with its group's ``_ahead`` offset and first ``wave``."""
    group_offsets = groups.selectExpr(
        "stream_id as _lane", "_minute as _time", "_ahead", "wave"
    )
    join_condition = F.expr("stream_id <=> _lane and _minute = _time")
    positions = boundary_messages.select(*_POSITION_KEY).join(
        group_offsets, join_condition
    )
    return materialize(positions.drop("_lane", "_time"), "tickets")


def _with_join_key(df: DataFrame, is_single: str = "true") -> DataFrame:
    """Add the null-safe join key ``_ticket`` and its ``_hash``, which is faster to sort.

    Rows that do not satisfy the SQL predicate ``is_single`` get the key of their group.
    """
    key_columns = [
        *_GROUP_KEY,
        *(
            F.when(F.expr(is_single), F.col(name)).alias(name)
            for name in _MESSAGE_COLUMNS
        ),
    ]
    return df.withColumns(
        {"_hash": F.xxhash64(*key_columns), "_ticket": F.struct(*key_columns)}
    )


def _cut(
    positions: DataFrame,
    interior_minutes: DataFrame,
    max_inflight: int,
    byte_budget: int,
    is_skewed: bool,
) -> DataFrame:
    """Assign a slice to each position. ``interior_minutes`` contribute only their byte totals."""
    numbered = with_running_aggregates(
        positions,
        _GROUP_KEY,
        _MESSAGE_COLUMNS,
        {"_place": running_count()},
        split=is_skewed,
    )
    wave_expr = f"(_ahead + _place - 1) div {max_inflight} as wave"
    waves = numbered.selectExpr(*_POSITION_KEY, wave_expr, "true as _is_cut")
    waves = waves.unionByName(interior_minutes.drop("piece"), allowMissingColumns=True)
    running_aggs = {"_end": running_sum(F.col("_weight"))}
    byte_offsets = with_running_aggregates(
        waves,
        ["wave"],
        ["_minute", *_MESSAGE_COLUMNS, "stream_id"],
        running_aggs,
        split=is_skewed,
    )
    piece_expr = f"(_end - _weight) div {byte_budget} as piece"
    return byte_offsets.filter("_is_cut").selectExpr(*_POSITION_KEY, "wave", piece_expr)


def _number_duplicates(duplicates: DataFrame, is_skewed: bool) -> DataFrame:
    """Number the rows that share a join key, in arbitrary order."""
    with_row_ids = duplicates.withColumn("_any", F.monotonically_increasing_id())
    numbered = with_running_aggregates(
        with_row_ids, ["_ticket"], ["_any"], {"_copy": running_count()}, split=is_skewed
    )
    return materialize(numbered.drop("_any"), "copies")


def _repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Move each slice into a few partitions. Otherwise every task writes a file for every slice."""
    n_partitions = SLICES_PER_TASK * shuffle_partition_count(sliced.sparkSession)
    # Assign a wave's buckets round-robin so that no partition gets several large ones.
    bucket = F.col("piece") * _FILES_PER_SLICE + F.pmod(
        F.hash("stream_id"), _FILES_PER_SLICE
    )
    return sliced.repartitionById(
        n_partitions, F.pmod(F.hash("wave") + bucket, n_partitions).cast("int")
    )


def _validation_fingerprint(schema: StructType, settings: IngestSettings) -> str:
    """Serialize everything that a validation result depends on, other than the message itself."""
    return repr((schema.json(), settings))


def _with_validation_result(
    messages: DataFrame, schema: StructType, settings: IngestSettings
) -> DataFrame:
    """Add each message's validation result as ``_verdict``, leaving the input columns unchanged."""
    backup_names = {
        name: f"_given_{name}"
        for name in _VALIDATION_COLUMNS
        if name in messages.columns
    }
    with_backups = messages.select(
        "*", *(F.col(name).alias(backup) for name, backup in backup_names.items())
    )
    original_columns = (
        quoted_col(backup_names.get(name, name)).alias(name)
        for name in messages.columns
    )
    return validate(with_backups, schema, settings).select(
        *original_columns, F.struct(*_VALIDATION_COLUMNS).alias("_verdict")
    )


def _reuse_or_revalidate(
    stored: DataFrame,
    rules: str,
    messages: DataFrame,
    schema: StructType,
    settings: IngestSettings,
) -> DataFrame:
    """Reuse the validation results in ``stored``, or revalidate if fingerprint ``rules`` is stale."""
    if rules != _validation_fingerprint(schema, settings):
        return materialize(validate(messages, schema, settings), "checked-anew")
    result_columns = {name: F.col(f"_verdict.{name}") for name in _VALIDATION_COLUMNS}
    return stored.withColumns(result_columns).drop("_verdict")


def ingest_in_slices(
    messages: DataFrame,
    sink: Sink,
    checkpoint_dir: str,
    settings: IngestSettings = DEFAULT_SETTINGS,
    max_bytes: int | None = None,
) -> None:
    """Ingest slices sequentially, one write each, starting a slice only after the previous one ends.

    A slice holds at most ``settings.max_inflight`` messages per stream and ``max_bytes`` in total,
    which defaults to one batch of maximum-size messages. Each message carries its zero-based
    ``slice_no``. A slice that the target does not accept is routed to ``retry`` or ``failure``, and
    ingestion continues with the next one.

    The slices are stored in ``checkpoint_dir``, which must be dedicated to this backlog. Calling
    again with the same directory sends only the remaining slices.

    Messages are validated in the same job that stores the slices, because planning the validation
    takes longer than running it on a small slice. A slice is validated at send time only if the
    target schema or the settings have changed since, or if ``split_arrays`` is enabled.
    """
    spark = messages.sparkSession
    schema = sink.record_schema()
    # This also initializes the sink's stores when the backlog turns out to be empty.
    validated = validate(
        messages.withColumn("slice_no", F.lit(0).cast("long")), schema, settings
    )
    sink.open(validated)
    fs = FileSystem(spark, checkpoint_dir)
    slices_dir = f"{checkpoint_dir}/slices"
    if not fs.exists(slices_dir):
        load_id = new_commit_id()
        staging_dir = f"{checkpoint_dir}/_staging-{load_id}"
        with Workspace(spark):
            max_slice_bytes = (
                max_bytes or max(settings.batch_size, 2) * settings.max_bytes
            )
            sliced = _repartition_by_slice(
                assign_slices(messages, settings, max_slice_bytes)
            )
            if not settings.split_arrays:
                sliced = _with_validation_result(sliced, schema, settings)
            sliced.write.partitionBy("wave", "piece").parquet(staging_dir)
        if not settings.split_arrays:
            fs.write_text(
                f"{staging_dir}/_rules", _validation_fingerprint(schema, settings)
            )
        fs.write_text(f"{staging_dir}/_load_id", load_id)
        fs.rename(staging_dir, slices_dir)

    load_id = fs.read_text(f"{slices_dir}/_load_id")
    fingerprint = _validation_fingerprint(schema, settings)
    is_prevalidated = (
        fs.exists(f"{slices_dir}/_rules")
        and fs.read_text(f"{slices_dir}/_rules") == fingerprint
    )
    result_field = StructField(
        "_verdict", validated.select(*_VALIDATION_COLUMNS).schema
    )
    stored_schema = (
        StructType([*messages.schema, result_field])
        if is_prevalidated
        else messages.schema
    )
    for slice_no, slice_path in enumerate(_iter_slice_dirs(fs, slices_dir)):
        commit_id = f"{load_id}-{slice_no:012d}"
        done_marker = f"{checkpoint_dir}/done/{slice_no}"
        if not fs.exists(done_marker):
            slice_df = spark.read.schema(stored_schema).parquet(slice_path)
            slice_df = slice_df.withColumn("slice_no", F.lit(slice_no).cast("long"))
            if is_prevalidated:
                with Workspace(spark):
                    validator = partial(_reuse_or_revalidate, slice_df, fingerprint)
                    sink.offer(
                        slice_df.drop("_verdict"),
                        commit_id,
                        settings,
                        validator,
                        nullcontext,
                    )
            else:
                sink.offer(slice_df, commit_id, settings)
            fs.make_folder(done_marker)


def _iter_slice_dirs(fs: FileSystem, root: str) -> Iterator[str]:
    def list_sorted_partitions(parent_dir: str, column: str) -> list[str]:
        names = [name for name in fs.names(parent_dir) if name.startswith(f"{column}=")]
        return [
            f"{parent_dir}/{name}"
            for name in sorted(names, key=lambda name: (len(name), name))
        ]

    for wave_dir in list_sorted_partitions(root, "wave"):
        yield from list_sorted_partitions(wave_dir, "piece")
