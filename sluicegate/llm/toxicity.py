"""A linear model of character n-grams scaled by naive Bayes ratios (Wang and Manning, 2012)."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicegate.llm.batches import (
    NormalizedText,
    iter_ngram_hashes,
    concat_ranges,
    run_start_mask,
    to_python_strings,
    slice_by_bytes,
)
from sluicegate.llm.frames import select_id_and_text
from sluicegate.session import Workspace, materialize

THRESHOLD = 0.3
# Must be a power of two.
WINDOW_CHARS = 2048
BROADCAST_LABELS = 1_000_000

_NGRAM_LENGTHS = range(4, 8)
_SLOT_BITS = 22
_SLICE_BYTES = 1 << 18
_LINE_SEARCH_STEPS = 2.0 ** np.arange(-40, 4.5, 0.5)
# Rows whose prediction variance is below this contribute almost nothing to the Hessian.
_MIN_CURVATURE = 1e-4
# G-test critical value; about one in 16,000 slots reaches it by chance.
_SIGNIFICANCE_THRESHOLD = 16.0


@dataclass(frozen=True)
class ToxicityModel:
    """Hash slots of the selected n-grams, with their weights and the bias in log odds."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the toxicity probability of the text's highest-scoring span; see :meth:`odds`."""
        return F.arrow_udf(
            lambda texts: pa.array(_sigmoid(self.odds(texts))), "double"
        )(text)

    def odds(self, texts: pa.Array) -> np.ndarray:
        """Return each text's log odds: the bias plus the maximum weight sum over any span.

        The full text is scanned in windows of ``WINDOW_CHARS`` with 50% overlap, and only the first
        occurrence of an n-gram in a window counts. As a result, appending text never lowers a
        score, a prefix does not offset what follows it, and weak signals do not accumulate over a
        long document. Null or empty text scores the bias.
        """
        slot_index = _build_slot_index(self.slots)
        max_sums = np.zeros(len(texts))
        is_known = slot_index >= 0
        for row_slice in slice_by_bytes(texts, _SLICE_BYTES):
            text = NormalizedText(
                to_python_strings(texts[row_slice]), gap=_NGRAM_LENGTHS[-1]
            )
            positions, slots = _find_ngram_occurrences(text, is_known)
            max_sums[row_slice] = _max_window_sums(
                text.lengths(), positions, slot_index.take(slots), self.weights
            )
        return self.bias + max_sums


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_fit_rows: int = 30_000,
    max_fit_bytes: int = 128 << 20,
    penalty: float = 3.0,
) -> ToxicityModel:
    """Train a model on the documents that appear in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Features are binary indicators of hashed 4- to 7-character n-grams, ignoring case and
    punctuation. Their naive Bayes log-count ratios are computed over all labelled documents. Every
    n-gram that is significantly more frequent in toxic texts is kept, so that features of a
    majority language cannot displace those of a minority language. A logistic regression with the
    L2 ``penalty`` is then fitted on the driver, using the scaled features of a deterministic
    sample. The sample is capped at ``max_fit_rows`` documents and at ``max_fit_bytes`` of feature
    data (1 to 4 bytes per feature).

    Null ids and null labels are ignored, and an id with conflicting labels is toxic. Null text is
    treated as empty, duplicate texts are deduplicated by majority label, and other columns are
    ignored. With no labelled documents every score is 0; with a single class all scores are equal.
    In both training and scoring, each text and all its n-grams must fit in one task's memory.
    """
    doc_labels = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    doc_labels = doc_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int") == 1).alias("toxic")
    )
    with Workspace(docs.sparkSession):
        doc_labels = materialize(doc_labels, "labels")
        if doc_labels.count() <= BROADCAST_LABELS:
            doc_labels = F.broadcast(doc_labels)
        examples = select_id_and_text(docs).join(doc_labels, "doc_id").groupBy("text")
        majority_label = F.avg(F.col("toxic").cast("int")) >= 0.5
        examples = examples.agg(majority_label.alias("toxic")).withColumn(
            "draw", F.xxhash64("text")
        )
        examples = materialize(examples, "labelled")
        n, n_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
        if not n:
            return ToxicityModel(np.zeros(0, dtype=np.int64), np.zeros(0), -np.inf)
        slots, ratios = _log_count_ratios(examples, n_toxic, n - n_toxic)
        feature_rows, toxic = _sample_training_rows(
            examples, slots, n, max_fit_rows, max_fit_bytes
        )
    weights, bias = _fit_logistic_regression(feature_rows, toxic, ratios, penalty)
    return ToxicityModel(slots, weights * ratios, bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace ``score`` and ``predicted`` (1 if the score is at least ``threshold``)."""
    scored = docs.withColumn("score", model.score(F.col("text")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(model.score(F.col("text")) < threshold)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _find_ngram_occurrences(
    text: NormalizedText, slot_mask: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash slot of each n-gram, filtered by ``slot_mask`` if given."""
    positions, slots = [], []
    for n, hashes in enumerate(iter_ngram_hashes(text.codes, _NGRAM_LENGTHS[-1]), 1):
        if n in _NGRAM_LENGTHS:
            ngram_slots = hashes >> np.uint32(32 - _SLOT_BITS)
            in_bounds = (text.codes[: len(ngram_slots)] != 0) & (
                text.codes[n - 1 :] != 0
            )
            positions.append(
                np.flatnonzero(
                    in_bounds
                    if slot_mask is None
                    else in_bounds & slot_mask.take(ngram_slots)
                )
            )
            slots.append(ngram_slots[positions[-1]])
    return np.concatenate(positions), np.concatenate(slots)


def _build_slot_index(slots: np.ndarray) -> np.ndarray:
    """Build a lookup array from each hash slot to its index in ``slots``, or -1 if absent."""
    slot_index = np.full(1 << _SLOT_BITS, -1, dtype=np.int32)
    slot_index[slots] = np.arange(len(slots))
    return slot_index


def _max_window_sums(
    lengths: np.ndarray,
    positions: np.ndarray,
    features: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return, for each text, the maximum subarray sum of weights within any of its windows."""
    pairs = np.sort(features.astype(np.int64) << 32 | positions)
    features = pairs >> 32
    positions = pairs & 0xFFFFFFFF
    # For a feature's first occurrence, the gap to the previous pair is longer than any window.
    gaps = np.diff(pairs, prepend=-WINDOW_CHARS)
    ngram_weights = weights.take(features)

    row_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    text_offsets = concat_ranges(np.zeros_like(lengths), lengths)
    max_sums = np.zeros(len(lengths))
    for shift in (0, WINDOW_CHARS // 2):
        window_offsets = np.minimum(
            text_offsets, (text_offsets + shift) & (WINDOW_CHARS - 1)
        )
        position_weights = np.bincount(
            positions, ngram_weights * (gaps > window_offsets.take(positions))
        )
        nonzero = np.flatnonzero(position_weights)
        window_starts = np.flatnonzero(
            run_start_mask(nonzero - window_offsets[nonzero])
        )
        windows = np.split(position_weights[nonzero], window_starts[1:])
        for row_id, prefix_sums in zip(
            row_ids[nonzero[window_starts]].tolist(), map(np.cumsum, windows)
        ):
            window_max = (
                prefix_sums - np.minimum.accumulate(np.minimum(prefix_sums, 0))
            ).max()
            max_sums[row_id] = max(max_sums[row_id], window_max)
    return max_sums


def _extract_features(
    texts: pa.Array, slots: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield distinct (row, feature) pairs. A feature is a slot, or its index in ``slots`` if given."""
    slot_index = None if slots is None else _build_slot_index(slots)
    slot_mask = None if slots is None else slot_index >= 0
    for row_slice in slice_by_bytes(texts, _SLICE_BYTES):
        text = NormalizedText(
            to_python_strings(texts[row_slice]), gap=_NGRAM_LENGTHS[-1]
        )
        row_keys = np.repeat(
            np.arange(row_slice.start, row_slice.stop) << _SLOT_BITS, text.lengths()
        )
        positions, ngram_slots = _find_ngram_occurrences(text, slot_mask)
        pairs = np.sort(
            row_keys[positions]
            | (ngram_slots if slots is None else slot_index[ngram_slots])
        )
        pairs = pairs[run_start_mask(pairs)]
        yield pairs >> _SLOT_BITS, pairs & ((1 << _SLOT_BITS) - 1)


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean documents in a partition that contain each slot."""
    counts = np.zeros(2 << _SLOT_BITS, dtype=np.int32)
    for batch in batches:
        toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for rows, slots in _extract_features(batch["text"]):
            np.add.at(counts, 2 * slots + toxic[rows], np.int32(1))
    clean, toxic = counts[::2], counts[1::2]
    seen_slots = np.flatnonzero(clean + toxic)
    yield pa.record_batch(
        {"slot": seen_slots, "toxic": toxic[seen_slots], "clean": clean[seen_slots]}
    )


def _log_count_ratios(
    examples: DataFrame, n_toxic: int, n_clean: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots significantly more frequent in toxic texts, and their log-count ratios."""
    partial_counts = examples.mapInArrow(
        _count_slots, "slot long, toxic int, clean int"
    )
    counts = partial_counts.groupBy("slot").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")

    def log_likelihood(doc_freq: Column, total: int) -> Column:
        terms = (
            count * F.log(F.try_divide(count, F.lit(total)))
            for count in (doc_freq, total - doc_freq)
        )
        return sum(F.coalesce(term, F.lit(0.0)) for term in terms)

    per_class_log_likelihood = log_likelihood(toxic, n_toxic) + log_likelihood(
        clean, n_clean
    )
    g_statistic = 2 * (
        per_class_log_likelihood - log_likelihood(toxic + clean, n_toxic + n_clean)
    )
    ratio = F.log((toxic + 1) / (n_toxic + 2)) - F.log((clean + 1) / (n_clean + 2))
    slot_stats = counts.select(
        "slot", ratio.alias("ratio"), g_statistic.alias("strength")
    )
    significant = slot_stats.filter(
        (F.col("ratio") > 0) & (F.col("strength") >= _SIGNIFICANCE_THRESHOLD)
    )
    selected = significant.select("slot", "ratio").toArrow().sort_by("slot")
    return selected["slot"].to_numpy(), selected["ratio"].to_numpy()


def _sample_training_rows(
    examples: DataFrame, slots: np.ndarray, n: int, max_rows: int, max_bytes: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect a deterministic sample: each row's features, as indices into ``slots``, and labels."""
    index_dtype = np.min_scalar_type(len(slots)).name

    def encode_features(texts: pa.Array) -> pa.Array:
        packed = [b""] * len(texts)
        for rows, features in _extract_features(texts, slots):
            row_starts = np.flatnonzero(run_start_mask(rows))
            for row, indices in zip(
                rows[row_starts], np.split(features.astype(index_dtype), row_starts[1:])
            ):
                packed[row] = indices.tobytes()
        return pa.array(packed, pa.binary())

    candidates = examples.filter(F.pmod("draw", F.lit(n)) < max_rows)
    # Find the sample cutoff first, so that no single task has to hold all the sampled features.
    cutoff = (
        candidates.select("draw")
        .orderBy("draw")
        .limit(max_rows)
        .agg(F.max("draw"))
        .first()[0]
    )
    encoded_features = F.arrow_udf(encode_features, "binary")("text").alias("places")
    sample = candidates.filter(F.col("draw") <= F.lit(cutoff)).select(
        "draw", "toxic", encoded_features
    )
    sample = materialize(sample, "fit-sample")
    sizes = (
        sample.selectExpr("draw", "length(places) AS size").toArrow().sort_by("draw")
    )
    if len(
        over_budget := sizes["draw"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy()) > max_bytes
        ]
    ):
        sample = sample.filter(F.col("draw") < int(over_budget[0]))
    table = sample.toArrow()
    feature_rows = [
        np.frombuffer(packed.as_buffer(), dtype=index_dtype)
        for packed in table["places"]
    ]
    order = np.argsort(table["draw"].to_numpy())
    return [feature_rows[row] for row in order], table["toxic"].to_numpy().astype(
        np.float64
    )[order]


def _fit_logistic_regression(
    feature_rows: list[np.ndarray],
    toxic: np.ndarray,
    ratios: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit a sparse logistic regression by Newton's method. The bias is only weakly regularized.

    The Hessian is never materialized, and is approximated from the rows with uncertain predictions.
    This only affects the search direction: the loss and gradient use all rows, so the optimum is
    unchanged.
    """
    penalties = np.append(np.full(len(ratios), penalty), 0.1)

    def compute_logits(rows: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
        scaled = weights[:-1] * ratios
        return np.array([scaled.take(indices).sum() for indices in rows]) + weights[-1]

    def sum_by_feature(rows: list[np.ndarray], values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(ratios))
        for indices, value in zip(rows, values.tolist()):
            np.add.at(sums, indices, value)
        return np.append(sums * ratios, values.sum())

    def hessian_vector_product(
        rows: list[np.ndarray], variances: np.ndarray, vector: np.ndarray
    ) -> np.ndarray:
        return penalties * vector + sum_by_feature(
            rows, variances * compute_logits(rows, vector)
        )

    def loss(weights: np.ndarray, logits: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * toxic) * logits).sum() + penalties @ weights**2 / 2
        )

    weights, logits = np.zeros(len(penalties)), np.zeros(len(toxic))
    while True:
        probs = _sigmoid(logits)
        gradient = penalties * weights + sum_by_feature(feature_rows, probs - toxic)
        variances = probs * (1 - probs)
        active_indices = np.flatnonzero(variances > _MIN_CURVATURE)
        active_rows = [feature_rows[row] for row in active_indices]
        step = _solve_conjugate_gradient(
            partial(hessian_vector_product, active_rows, variances[active_indices]),
            gradient,
        )
        if not gradient @ step >= 1e-3:
            return weights[:-1], float(weights[-1])
        logit_step = compute_logits(feature_rows, step)
        losses = [
            loss(weights - step_size * step, logits - step_size * logit_step)
            for step_size in _LINE_SEARCH_STEPS
        ]
        best_step_size = _LINE_SEARCH_STEPS[np.argmin(losses)]
        weights, logits = (
            weights - best_step_size * step,
            logits - best_step_size * logit_step,
        )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], target: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = target`` by conjugate gradients, to a relative residual of 0.1."""
    x = np.zeros(len(target))
    residual = target
    direction = target
    sq_error = initial_sq_error = residual @ residual
    while sq_error > initial_sq_error / 100:
        product = matvec(direction)
        step_size = sq_error / (direction @ product)
        x = x + step_size * direction
        residual = residual - step_size * product
        sq_error, prev_sq_error = residual @ residual, sq_error
        direction = residual + sq_error / prev_sq_error * direction
    return x
