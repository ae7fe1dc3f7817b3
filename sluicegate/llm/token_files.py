"""Tokenize documents into bit-packed files ordered by ``doc_id``, and read them back.

Each task attempt writes to unique file names. The valid files are listed in a manifest that Spark
commits only if the whole job succeeds, so tasks can safely fail and be retried at any time.
"""

import os
import re
import uuid
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluicegate.filesystem import FileSystem
from sluicegate.llm.batches import split_batches
from sluicegate.llm.encoders import (
    TextEncoder,
    CachedWordEncoder,
    is_whitespace_invariant,
    load_tokenizer,
)
from sluicegate.llm.frames import select_id_and_text
from sluicegate.llm.token_format import TokenFile, TokenWriter, required_bit_width
from sluicegate.session import Workspace, materialize, shuffle_partition_count

_SLICE_BYTES = 4 << 20
_IDS_PER_READ = 1 << 21


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    by_word: bool = False,
    file_ids: int = 1 << 28,
) -> None:
    """Tokenize each text in full, append ``eos_id``, and write the token ids to a new ``folder``.

    ``tokenizer_path`` points to a Hugging Face ``tokenizers`` file; no special tokens are added.
    Token ids use the minimum bit width for the vocabulary. The writer rolls over to a new file once
    the current one has at least ``file_ids`` tokens.

    ``by_word`` encodes each distinct word only once, which is several times faster. The output is
    identical for tokenizers that split on whitespace and discard it; others raise ``ValueError``.

    Null or empty text is stored as just ``eos_id``. Null ``doc_id`` values sort first, ties are
    broken by a hash of the text, and duplicate rows are kept. Other columns are ignored, and empty
    input produces a folder with no documents. Each text, however long, is loaded and encoded in
    full by a single task.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = load_tokenizer(tokenizer_json)
    bit_width = required_bit_width(max(*tokenizer.get_vocab().values(), eos_id) + 1)
    if by_word and not is_whitespace_invariant(tokenizer):
        raise ValueError(
            "This tokenizer's ids depend on white space; it cannot encode by word"
        )
    filesystem = FileSystem(spark, folder)
    if filesystem.exists(f"{folder}/manifest"):
        raise FileExistsError(folder)
    folder_uri = filesystem.make_folder(folder)
    encoder_cls = CachedWordEncoder if by_word else TextEncoder
    broadcast_state = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each Python worker caches the broadcast value, so its tasks share one encoder and its cache.
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            worker_state["encoder"] = encoder_cls(
                load_tokenizer(worker_state["definition"])
            )
        arrow_fs, path = _resolve_filesystem(folder_uri)
        partition_id = TaskContext.get().partitionId()
        chunks = split_batches(batches, _SLICE_BYTES)
        for file_index, first_chunk in enumerate(chunks):
            file_name = (
                f"tokens-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.bin"
            )
            writer = TokenWriter(
                arrow_fs.open_output_stream(f"{path}/{file_name}"), bit_width
            )
            for batch in chain([first_chunk], chunks):
                encoded = worker_state["encoder"].encode(batch["text"])
                token_ids = np.insert(
                    encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], eos_id
                )
                writer.append(
                    batch["doc_id"], encoded.value_lengths().to_numpy() + 1, token_ids
                )
                if writer.n_tokens >= file_ids:
                    break
            entry = {
                "part": partition_id,
                "file": file_name,
                "n_docs": writer.finish(),
                "n_tokens": writer.n_tokens,
            }
            yield pa.RecordBatch.from_pylist([entry])

    sort_keys = ("doc_id", "tie")
    texts = select_id_and_text(docs).withColumn("tie", F.xxhash64("text"))
    sorted_texts = texts.repartitionByRange(
        shuffle_partition_count(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    written_files = sorted_texts.mapInArrow(
        write_partition, "part long, file string, n_docs long, n_tokens long"
    )
    with Workspace(spark):
        # An unpartitioned window is fine here because there is only one row per file.
        start = F.sum("n_tokens").over(Window.orderBy("part", "file")) - F.col(
            "n_tokens"
        )
        manifest = materialize(written_files, "token-files").withColumn("start", start)
        manifest.drop("part").write.parquet(f"{folder}/manifest")
    broadcast_state.destroy()


def read_tokens(
    spark: SparkSession,
    folder: str,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
    schema: str = "doc_id long, start long, ids array<int>",
) -> DataFrame:
    """Read one row per stored document: ``doc_id``, ``start`` (global token offset) and ``ids``.

    ``transform`` maps each batch of these rows to a batch matching ``schema``. It runs in the Python
    worker that unpacks the tokens, which avoids a round trip through the JVM.
    """
    folder_uri = FileSystem(spark, folder).make_folder(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, path = _resolve_filesystem(folder_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with arrow_fs.open_input_file(f"{path}/{entry['file']}") as stream:
                token_file = TokenFile(stream)
                for doc_slice in token_file.document_runs(_IDS_PER_READ):
                    offsets = token_file.starts[doc_slice.start : doc_slice.stop + 1]
                    token_ids = token_file.read(offsets[0], offsets[-1]).view(np.int32)
                    columns = {
                        "doc_id": token_file.doc_ids[doc_slice],
                        "start": offsets[:-1] + entry["start"],
                        "ids": pa.ListArray.from_arrays(
                            offsets - offsets[0], token_ids
                        ),
                    }
                    yield transform(pa.record_batch(columns))

    manifest = spark.read.parquet(f"{folder}/manifest").repartition(
        shuffle_partition_count(spark)
    )
    return manifest.mapInArrow(read_partition, schema)


def read_window(spark: SparkSession, folder: str, start: int, count: int) -> np.ndarray:
    """Return ``count`` token ids from global offset ``start``, reading only the blocks needed."""
    arrow_fs, path = _resolve_filesystem(FileSystem(spark, folder).make_folder(folder))
    overlaps_window = (F.col("start") < start + count) & (
        F.col("start") + F.col("n_tokens") > start
    )
    chunks = [np.zeros(0, dtype=np.uint32)]
    for entry in (
        spark.read.parquet(f"{folder}/manifest")
        .filter(overlaps_window)
        .orderBy("start")
        .collect()
    ):
        with arrow_fs.open_input_file(f"{path}/{entry.file}") as stream:
            chunks.append(
                TokenFile(stream).read(start - entry.start, start + count - entry.start)
            )
    return np.concatenate(chunks)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
