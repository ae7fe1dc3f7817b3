"""Tests for the toxicity classifier. All insults in this file are made up."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from sluicegate.llm import toxicity
from sluicegate.llm.queries import classify_toxicity, read_table, build_toxicity_model
from sluicegate.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from tests.support import Tables, collect_rows, sample_dir

INSULTS = ["wombrat", "xylogoon", "quackwit", "jockweed"]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def text_of(n):
    words = generate_text(n, 20 + n % 80).split() + random.Random(n).choices(
        INSULTS, k=3 * (n % 5 == 0)
    )
    random.Random(n).shuffle(words)
    return " ".join(words)


def test_trains_on_a_sample_and_scores_full_documents(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "BROADCAST_LABELS", 10)
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 0),
        (None, 1),
        (9000, 0),
        (9001, None),
    ]
    rows = [*((n, text_of(n)) for n in range(400)), *make_edge_case_rows()]
    rows.append((500, f"{generate_text('long', 50_000)} WOMBRAT! Quackwit, jockweed"))
    docs = make_documents_df(spark, rows)
    model = train_toxicity(docs, make_labels_df(spark, labels), max_fit_rows=200)
    scored = collect_rows(
        score_toxicity(docs, model).select("doc_id", "score", "predicted")
    )
    assert len(scored) == len(rows) and all(0 <= score <= 1 for _, score, _ in scored)
    assert {doc_id for doc_id, _, predicted in scored if predicted} == {
        *range(0, 400, 5),
        500,
    }
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns and filtered_df.count() == len(rows) - 81


def test_drops_nothing_with_empty_or_single_class_labels(spark):
    docs = make_documents_df(spark, make_edge_case_rows())
    for labels in ([], [(9000, 0), (9003, 0), (9004, 0)]):
        assert drop_toxic(
            docs, train_toxicity(docs, make_labels_df(spark, labels))
        ).count() == len(make_edge_case_rows())
    empty_df = make_documents_df(spark, [])
    assert (
        score_toxicity(
            empty_df, train_toxicity(empty_df, make_labels_df(spark, [(1, 1)]))
        ).count()
        == 0
    )


def test_held_out_accuracy(spark):
    labels = {
        row["doc_id"]: row["toxic"] for row in Tables(sample_dir("sf0.1"))["labels"]
    }
    scored = collect_rows(classify_toxicity(spark, sample_dir("sf0.1")))
    eval_rows = np.array(
        [(labels[i], s, p) for i, held_out, s, p in scored if held_out and i in labels]
    )
    toxic = eval_rows[eval_rows[:, 0] == 1]
    clean = eval_rows[eval_rows[:, 0] == 0]
    assert (toxic[:, 1, None] > clean[:, 1]).mean() > 0.95
    assert toxic[:, 2].mean() > 0.85 and clean[:, 2].mean() < 0.02


def test_detects_toxicity_in_an_underrepresented_language(spark):
    common = generate_text("abuse", 300, vocabulary=10**6)
    rare = "щурогон"
    rows = [(n, f"{generate_text(n, 20)} {common}") for n in range(60)]
    rows += [(n, f"{generate_text(n, 20)} {rare}") for n in range(60, 72)]
    rows += [(n, generate_text(n, 20)) for n in range(72, 400)]
    labels_df = make_labels_df(spark, [(n, int(n < 72)) for n in range(400)])
    model = train_toxicity(make_documents_df(spark, rows), labels_df)
    unseen_df = make_documents_df(
        spark, [(1, common), (2, rare), (3, generate_text("unseen", 20))]
    )
    assert collect_rows(drop_toxic(unseen_df, model).select("doc_id")) == [(3,)]


def test_recall_in_every_language(spark):
    tables = Tables(sample_dir("sf0.1"))
    toxic_ids = {row["doc_id"] for row in tables["labels"] if row["toxic"]}
    scored = collect_rows(
        classify_toxicity(spark, sample_dir("sf0.1")).select("doc_id", "predicted")
    )
    predictions = dict(scored)
    predictions_by_lang = defaultdict(list)
    for doc in tables["documents"]:
        if doc["doc_id"] in toxic_ids:
            predictions_by_lang[doc["lang"]].append(predictions[doc["doc_id"]])
    assert (
        len(predictions_by_lang) == 4
        and min(map(np.mean, predictions_by_lang.values())) > 0.85
    )


def test_sparse_logistic_regression_converges_to_optimum():
    rng = np.random.default_rng(0)
    feature_mask = rng.random((500, 200)) < rng.random((500, 1)) / 4
    ratios = rng.uniform(0.1, 6, 200)
    labels = feature_mask[:, :5].any(axis=1).astype(float)
    weights, bias = toxicity._fit_logistic_regression(
        [np.flatnonzero(row) for row in feature_mask], labels, ratios, 3.0
    )
    features = np.column_stack([feature_mask * ratios, np.ones(500)])
    penalties = [3.0] * 200 + [0.1]
    coefficients = np.append(weights, bias)
    scores = 1 / (1 + np.exp(-features @ coefficients))
    gradient = features.T @ (scores - labels) + penalties * coefficients
    hessian = features.T * (scores * (1 - scores)) @ features + np.diag(penalties)
    assert gradient @ np.linalg.solve(hessian, gradient) < 2e-3


def hash_ngrams(text):
    """Yield the position and hash bucket of each n-gram, hashing one character at a time."""
    normalized = re.sub(r"[\W_]+", " ", f" {(text or '').lower()} ")
    for position in range(len(normalized)):
        hash_value = 0
        for n, character in enumerate(normalized[position : position + 7], 1):
            hash_value = (hash_value ^ ord(character)) * 0x9E3779B1 % 2**32
            if n >= 4:
                yield position, hash_value >> 10


def test_ratios_and_scores_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "WINDOW_CHARS", 64)
    n_toxic, n_clean = 30, 120
    docs = make_documents_df(spark, [(n, text_of(n)) for n in range(150)])
    doc_freqs = [Counter(), Counter()]
    for n in range(150):
        doc_freqs[n % 5 == 0].update({bucket for _, bucket in hash_ngrams(text_of(n))})

    def log_likelihood(count, total):
        return sum(k * math.log(k / total) for k in (count, total - count) if k)

    expected_ratios = {}
    for bucket, toxic_freq in sorted(doc_freqs[1].items()):
        clean_freq = doc_freqs[0][bucket]
        split_ll = log_likelihood(toxic_freq, n_toxic) + log_likelihood(
            clean_freq, n_clean
        )
        if (
            toxic_freq / n_toxic > clean_freq / n_clean
            and split_ll - log_likelihood(toxic_freq + clean_freq, 150) >= 8
        ):
            expected_ratios[bucket] = math.log(
                (toxic_freq + 1) / (n_toxic + 2) / ((clean_freq + 1) / (n_clean + 2))
            )
    examples_df = docs.selectExpr("text", "doc_id % 5 = 0 AS toxic")
    buckets, actual_ratios = toxicity._log_count_ratios(examples_df, n_toxic, n_clean)
    assert len(expected_ratios) > 50 and dict(
        zip(buckets.tolist(), actual_ratios)
    ) == pytest.approx(expected_ratios)

    texts = [*map(text_of, range(200, 220)), None, "", "Wombrat!" * 40]
    model_buckets = sorted(
        {bucket for text in texts for _, bucket in hash_ngrams(text)}
    )[::3]
    weights = dict(
        zip(model_buckets, np.random.default_rng(0).normal(size=len(model_buckets)))
    )

    def max_window_score(text):
        ngrams, max_score = sorted(hash_ngrams(text)), 0
        for start in range(0, len(text or ""), 32):
            running_sum, first_positions = 0, {
                bucket: pos for pos, bucket in reversed(ngrams) if pos >= start
            }
            for position in range(start, start + 64):
                gain = sum(
                    weights.get(bucket, 0)
                    for bucket, pos in first_positions.items()
                    if pos == position
                )
                running_sum = max(0, running_sum + gain)
                max_score = max(max_score, running_sum)
        return max_score

    model = toxicity.ToxicityModel(
        np.array(model_buckets), np.array([*weights.values()]), -2.0
    )
    assert model.odds(pa.array(texts)) == pytest.approx(
        [max_window_score(text) - 2 for text in texts]
    )


def test_training_sample_respects_max_bytes(spark):
    examples_df = make_documents_df(
        spark, [(n, generate_text(n, 50)) for n in range(40)]
    )
    examples_df = examples_df.selectExpr(
        "text", "true AS toxic", "xxhash64(text) AS draw"
    )
    feature_indices, _ = toxicity._sample_training_rows(
        examples_df, np.arange(1 << 22), 40, 40, max_bytes=50_000
    )
    assert 40_000 < sum(indices.nbytes for indices in feature_indices) <= 50_000


def test_held_out_predictions_are_robust_to_clean_padding(spark):
    data_dir = sample_dir("sf0.1")
    model = build_toxicity_model(read_table(spark, data_dir, "documents"), data_dir)
    labels = {row["doc_id"]: row["toxic"] for row in Tables(data_dir)["labels"]}
    held_out = [defaultdict(list), defaultdict(list)]
    for doc in Tables(data_dir)["documents"]:
        if doc["doc_id"] in labels and zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2:
            held_out[labels[doc["doc_id"]]][doc["lang"]].append(doc["text"])

    def is_rejected(texts):
        return 1 / (1 + np.exp(-model.odds(pa.array(texts)))) >= toxicity.THRESHOLD

    assert len(held_out[1]) == 4
    assert min(is_rejected(texts).mean() for texts in held_out[1].values()) > 0.8
    clean, toxic = (
        np.array(sum(texts.values(), []), dtype=object) for texts in held_out
    )
    clean, true_positives, rng = (
        clean[~is_rejected(clean)],
        toxic[is_rejected(toxic)],
        random.Random(0),
    )
    paddings = ["\n".join(rng.choices(clean, k=50)) for _ in true_positives]
    assert is_rejected(
        [f"{text}\n{padding}" for text, padding in zip(true_positives, paddings)]
    ).all()
    assert (
        is_rejected(
            [f"{pad}\n{text}" for text, pad in zip(true_positives, paddings)]
        ).mean()
        > 0.97
    )
    assert is_rejected(paddings).mean() < 0.05
