import math
from collections import Counter

import pytest

from sluicegate.llm import ngram_counts
from sluicegate.llm.lm_scoring import score_documents
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    tokenize,
)
from tests.support import assert_same_rows, collect_rows


def ngrams(words, order):
    return Counter(
        tuple(words[i : i + n])
        for n in range(1, order + 1)
        for i in range(len(words) - n + 1)
    )


def brute_force(rows, order):
    tokenized_docs = [tokenize(text) for _, text in rows]
    corpus_counts = Counter()
    total_words = sum(map(len, tokenized_docs))
    for words in tokenized_docs:
        corpus_counts.update(ngrams(words, order))
    for (doc_id, _), words in zip(rows, tokenized_docs):
        doc_counts = ngrams(words, order)

        def score_ngram(ngram):
            count = corpus_counts[ngram] - doc_counts[ngram]
            if len(ngram) == 1:
                return (count + 1) / (total_words - len(words) + 1)
            return (
                count / (corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]])
                if count
                else 0.4 * score_ngram(ngram[1:])
            )

        doc_ngrams = [
            tuple(words[max(0, end - order) : end]) for end in range(1, len(words) + 1)
        ]
        n_unknown = sum(corpus_counts[(word,)] == doc_counts[(word,)] for word in words)
        yield doc_id, len(words), n_unknown, round(
            sum(math.log10(score_ngram(g)) for g in doc_ngrams), 4
        )


@pytest.mark.parametrize(
    ("order", "fan_out"), [(3, 1024), (2, 4)], ids=["direct", "in a tree"]
)
def test_scores_match_brute_force(spark, monkeypatch, order, fan_out):
    monkeypatch.setattr(ngram_counts, "FAN_OUT", fan_out)
    monkeypatch.setattr(ngram_counts, "PARTITION_WORDS", 2000)
    monkeypatch.setattr(ngram_counts, "BLOCK_BYTES", 4000)
    rows = [
        *((n, generate_text(n % 50, 3 * n, vocabulary=12)) for n in range(60)),
        *make_edge_case_rows(),
    ]
    scores = collect_rows(score_documents(make_documents_df(spark, rows), order))
    assert_same_rows(
        [(*row[:3], round(row[3], 4)) for row in scores], brute_force(rows, order)
    )
    for _, n_words, _, log_score, perplexity in scores:
        assert perplexity == (
            pytest.approx(10 ** (-log_score / n_words)) if n_words else None
        )


def test_empty_table_and_null_text(spark):
    assert score_documents(make_documents_df(spark, []), order=2).count() == 0
    assert collect_rows(
        score_documents(make_documents_df(spark, [(1, None)]), order=2)
    ) == [(1, 0, 0, 0.0, None)]
