"""Tests for secret scanning. All keys, tokens and passwords in this file are fake."""

import math
import random
import re
import time
from itertools import pairwise
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from sluicegate.llm import secret_scan
from sluicegate.llm.secret_scan import ENCODINGS, randomness_p_value, scan_secrets
from tests.llm.corpus import (
    make_documents_df,
    find_secret_spans,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows


def spans_by_row(spark, rows):
    results = collect_rows(scan_secrets(make_documents_df(spark, rows)))
    return [
        (doc_id, [tuple(span.values()) for span in spans]) for doc_id, spans in results
    ]


def random_token(rng, encoding, length):
    return "".join(rng.choices("".join(ENCODINGS[encoding]), k=length))


def test_known_patterns_match_brute_force(spark):
    rng = random.Random(0)
    parts = [
        "token",
        "API_KEY",
        "Passwd",
        "secret:",
        "=",
        '"',
        " ",
        "😀é",
        "abc12",
        "\n",
        "AKIA",
    ]
    parts += ["AKIA" + "Q7" * 8, "0f" * 6, "0f" * 12, "ſecret=abcdefg"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300)]
    texts += ["secret:token: abcdefg", 'token = "%s" 😀 ' % ("ab12" * 7) * 700]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    actual = [
        (i, [s for s in spans if s[0] != "random"])
        for i, spans in spans_by_row(spark, rows)
    ]
    assert_same_rows(
        actual, [(doc_id, find_secret_spans(text)) for doc_id, text in rows]
    )


def test_flags_random_tokens_but_not_structured_tokens(spark):
    rng = random.Random(1)
    keys = [
        random_token(rng, name, n)
        for name in ENCODINGS
        for n in (28, 44, 90)
        for _ in range(8)
    ]
    non_secrets = [
        "Donaudampfschifffahrtsgesellschaft",
        "1234567890123456789012",
        "AbstractSingletonProxyFactoryBean",
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "A1A1A1A1A1A1A1A1A1A1A1A1A1A1",
        "usr/local/share/python3/site/packages",
        "snake_case_name_of_version_2_helper",
    ]
    rows = list(
        enumerate(f"é😀 {token} {generate_text(0, 5)}" for token in keys + non_secrets)
    )
    spans_by_id = dict(spans_by_row(spark, rows))
    detected = [
        n
        for n, key in enumerate(keys)
        if any(s[1:] == (3, 3 + len(key)) for s in spans_by_id[n])
    ]
    assert len(detected) >= 0.97 * len(keys)
    assert [
        token for n, token in enumerate(non_secrets, len(keys)) if spans_by_id[n]
    ] == []


def test_random_tokens_rarely_have_small_p_values(spark):
    rng = random.Random(2)
    tokens = [
        (random_token(rng, name, n),) for name in ENCODINGS for n in (20, 64) * 150
    ]
    p_values_df = spark.createDataFrame(tokens, "token string").select(
        randomness_p_value(F.col("token"))
    )
    p_values = [value for (value,) in collect_rows(p_values_df)]
    assert sum(value < 0.02 for value in p_values) < 0.03 * len(p_values)


def test_skips_random_tokens_covered_by_known_pattern_spans(spark):
    rng = random.Random(3)
    templates = [
        "{key}",
        "token={key}",
        "{hex}",
        "secret: a.{hex}.{key}",
        "{key}{hex}X",
        "x{key}",
    ]
    parts = [
        template.format(
            key=random_token(rng, "base62", 30), hex=random_token(rng, "hex", 24)
        )
        for template in rng.choices(templates, k=600)
    ]
    spans_by_id = dict(spans_by_row(spark, [(-1, " ".join(parts)), *enumerate(parts)]))
    random_spans = [span[1:] for span in spans_by_id[-1] if span[0] == "random"]
    known_spans = [span[1:] for span in find_secret_spans(" ".join(parts))]
    assert len(random_spans) > 150
    assert not any(
        a <= start and end <= b for start, end in random_spans for a, b in known_spans
    )
    assert len(random_spans) == sum(
        span[0] == "random" for n in range(600) for span in spans_by_id[n]
    )


def test_scan_time_scales_linearly_with_checksum_list_length(spark):
    rng = random.Random(4)
    digests = [random_token(rng, "hex", 32) for _ in range(16_000)]

    def time_scan(n_texts):
        rows = [(n, "\n".join(digests[n::n_texts])) for n in range(n_texts)]
        start_time = time.monotonic()
        n_spans = (
            scan_secrets(make_documents_df(spark, rows, 1))
            .agg(F.sum(F.size("spans")))
            .first()[0]
        )
        assert n_spans == len(digests)
        return time.monotonic() - start_time

    baseline_seconds = time_scan(100)
    assert time_scan(1) < 3 * baseline_seconds


def plain_p_value(token):
    """Compute the randomness p-value in pure Python, using the exact normal CDF."""
    char_classes = next(c for c in ENCODINGS.values() if set(token) <= set("".join(c)))
    alphabet = "".join(char_classes)
    normal_sf = lambda z: 1 - NormalDist().cdf(z)
    n = len(token)
    k = len(alphabet)
    pairs = list(pairwise(map(alphabet.index, token)))

    def pearson_statistic(categories):
        counts = [
            (sum(map(token.count, chars)), n * len(chars) / k) for chars in categories
        ]
        return sum(
            (observed - expected) ** 2 / expected for observed, expected in counts
        )

    def chi_squared_sf(x, dof):
        return normal_sf(
            (math.cbrt(x / dof) - 1 + 2 / (9 * dof)) / math.sqrt(2 / (9 * dof))
        )

    scale = (k + 2 * n - 6) / (2 * n)
    dof = (k - 1) * (n - 1) / n / scale**2
    n_transitions = sum((a < k / 2) != (b < k / 2) for a, b in pairs)
    covariance = sum((a - (k - 1) / 2) * (b - (k - 1) / 2) for a, b in pairs)
    min_p_value = min(
        chi_squared_sf((pearson_statistic(alphabet) - k + 1) / scale + dof, dof),
        chi_squared_sf(pearson_statistic(char_classes), len(char_classes) - 1),
        2
        * normal_sf((abs(n_transitions - (n - 1) / 2) - 0.5) / math.sqrt((n - 1) / 4)),
        2 * normal_sf(abs(covariance) / ((k * k - 1) / 12 * math.sqrt(n - 1))),
    )
    return min(1, 4 * min_p_value)


def test_randomness_p_value_matches_python_reference(spark):
    rng = random.Random(5)
    tokens = [
        random_token(rng, name, 36 // n) * n for name in ENCODINGS for n in (1, 3)
    ]
    tokens_df = spark.createDataFrame([(token,) for token in tokens], "token string")
    p_values = [
        value
        for (value,) in collect_rows(
            tokens_df.select(randomness_p_value(F.col("token")))
        )
    ]
    assert p_values == pytest.approx(
        [*map(plain_p_value, tokens)], rel=0.005, abs=1e-12
    )


def test_cutoffs_match_benjamini_hochberg_procedure(spark):
    rng = random.Random(6)
    steps_by_class = {
        mean: [int(rng.expovariate(1 / mean)) for _ in range(500)]
        for mean in (3, 15, 60)
    }
    expected = {}
    for length_class, steps in steps_by_class.items():
        for rank, step in enumerate(sorted(steps, reverse=True), 1):
            if 10 ** (-step / 20) <= 0.01 * rank / len(steps):
                expected[length_class] = step
    rows = [
        (length_class, step)
        for length_class, steps in steps_by_class.items()
        for step in steps
    ]
    candidates_df = spark.createDataFrame(rows, "length_class long, step long")
    cutoffs = secret_scan._benjamini_hochberg_cutoffs(candidates_df, 0.01)
    assert spark.range(1).select(cutoffs).first()[0] == expected and len(expected) == 2


def test_handles_empty_input_and_uses_no_python_udfs(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "materialize", lambda df, _: df)
    assert scan_secrets(make_documents_df(spark, [])).count() == 0
    plan = (
        scan_secrets(make_documents_df(spark, [(1, "text")]))
        ._jdf.queryExecution()
        .toString()
    )
    assert "regexp_extract_all" in plan and not re.search("Python|Arrow|Pandas", plan)
