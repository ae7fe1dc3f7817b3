"""Queries that run each operator with production parameters on a full table in a data directory."""

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicegate.llm.decontamination import build_contamination_report
from sluicegate.llm.embedding_dedup import find_near_duplicate_vectors
from sluicegate.llm.frames import WORD_PATTERN, select_id_and_text
from sluicegate.llm.jaccard_join import find_near_duplicate_groups
from sluicegate.llm.lm_scoring import score_documents
from sluicegate.llm.mixing import MixPlan, make_cyclic_weights, plan_mix
from sluicegate.llm.secret_scan import scan_secrets
from sluicegate.llm.sharding import balance_shards, record_size, with_position
from sluicegate.llm.substring_dedup import remove_repeated_passages
from sluicegate.llm.token_files import read_tokens, write_tokens
from sluicegate.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from sluicegate.session import materialize, new_work_dir

N_SHARDS = 24
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind, and a digest of the regex matches."""
    spans = F.col("spans")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(spans, lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    def serialize_spans(span_array: Column) -> Column:
        return F.array_join(
            F.transform(
                span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    pattern_spans = F.filter(spans, lambda span: span["kind"] != "random")
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
        count_spans("random"),
    )


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group, at cosine similarity 0.98 per label."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size, with cyclic source weights 3, 1, 2 and up to 2 epochs."""
    return plan_mix(docs, make_cyclic_weights(3, 1, 2), budget=1.5, max_epochs=2)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's target."""
    mix = plan_training_mix(read_table(spark, data_dir, "documents"))
    source_targets = spark.createDataFrame(
        [
            ([source], size, mix.targets[source])
            for source, size in mix.source_sizes.items()
        ],
        "sources array<string>, source_size long, target double",
    )
    # Safe to broadcast: plan_mix has already validated the number of sources.
    return mix.members.join(F.broadcast(source_targets), "sources").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("taken_for")).alias("taken"),
        F.col("sources")[0].alias("source"),
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, within 10% edit distance."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return build_contamination_report(docs, benchmark)


def pack_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents as bit-packed token ids, then read back each one's offset and checksum."""

    def compute_checksums(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = [row.values.to_numpy().astype("<u4") for row in batch["ids"]]
        result = batch.drop_columns("ids").append_column(
            "n_tokens", pa.array(map(len, ids))
        )
        return result.append_column("ids_crc32", pa.array(map(zlib.crc32, ids)))

    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    output_dir = new_work_dir(spark, "tokens")
    write_tokens(
        read_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer_path,
        EOS_TOKEN_ID,
        by_word=True,
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return read_tokens(spark, output_dir, compute_checksums, schema)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by bytes. ``slot`` is the position within a shard."""
    docs = read_table(spark, data_dir, "documents")
    slot_map = balance_shards(docs, new_work_dir(spark, "slot-map"), N_SHARDS)
    text = F.coalesce("text", F.lit(""))
    records = docs.select(
        "doc_id", record_size(text).alias("size"), F.crc32(text).alias("text_crc32")
    )
    return with_position(materialize(records, "records"), slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with Stupid Backoff, using leave-one-out trigram counts."""
    return score_documents(read_table(spark, data_dir, "documents"))


def is_held_out(doc_id: Column) -> Column:
    """Return whether the id is in the 25% holdout set used to evaluate the classifier."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def build_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the labeled documents outside the holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return train_toxicity(docs, labels.filter(~is_held_out(F.col("doc_id"))))


def classify_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, build_toxicity_model(docs, data_dir))
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"
    )


def remove_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in an earlier document, and count the words removed from each."""
    deduped = remove_repeated_passages(
        select_id_and_text(read_table(spark, data_dir, "documents"))
    )
    remaining_words = F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN), 0
    )
    digest = F.sha2(F.array_join(remaining_words, " "), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)
