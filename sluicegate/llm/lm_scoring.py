"""Score documents with a stupid-backoff n-gram model of the corpus (Brants et al., 2007)."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicegate.llm.ngram_counts import Block, Corpus, Occurrences
from sluicegate.session import Workspace


def score_documents(docs: DataFrame, order: int = 3, backoff: float = 0.4) -> DataFrame:
    """Score how well the rest of the corpus predicts each document. Junk and rare languages score low.

    One hash-partitioned count table per n-gram length is built over all of ``docs``. It is joined
    to the documents' exploded n-grams, and the words' log scores are summed per document.

    A word scores ``count(n-gram) / count(its context)`` for the longest n-gram ending in it that
    occurs in other documents, multiplied by ``backoff`` for each backoff step. The unigram score is
    ``(count + 1) / (words + 1)``. All counts are leave-one-out, so a document cannot predict
    itself. Text is split on ASCII whitespace, and A to Z are lowercased.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_unknown`` (words found in no other
    document), ``log10_score`` (the sum) and ``perplexity``. Null or empty text has no words, a sum
    of 0 and a null perplexity. Duplicate rows are separate documents and predict each other; ids
    may be null or repeated. Other columns are ignored, and empty input gives an empty result.
    A very long text gets its own block, which must fit in the memory of a single task.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff above 0 and at most 1")
    with Workspace(docs.sparkSession) as workspace:
        corpus = Corpus(docs)
        lookups = [
            corpus.join_counts(partial(_count_ngrams, n=n)) for n in range(1, order + 1)
        ]
        score_sums = corpus.per_block(
            lookups,
            partial(_sum_scores, n_words=corpus.n_words, backoff=backoff),
            "doc_id long, n_words long, n_unknown long, log10_score double",
        )
        scores = workspace.keep(score_sums, "lm-scores")
    return scores.withColumn(
        "perplexity", F.pow(10, -F.try_divide("log10_score", "n_words"))
    )


def _count_ngrams(block: Block, n: int) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(block.ngrams(n)[block.places() >= n - 1], return_counts=True)


def _leave_one_out_counts(
    block: Block, n: int, ngram_ends: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """For each word, count how often the n-gram ending at it occurs in other documents."""
    occurrences = Occurrences.of(
        block.ngrams(n)[ngram_ends], block.owners()[ngram_ends]
    )
    pair_ids = np.cumsum(occurrences.new_owner) - 1
    counts = np.zeros(len(block.words))
    counts[ngram_ends[occurrences.order]] = (
        totals[np.cumsum(occurrences.new_key) - 1] - np.bincount(pair_ids)[pair_ids]
    )
    return counts


def _sum_scores(
    block: Block, totals: list[np.ndarray], n_words: int, backoff: float
) -> pa.Table:
    doc_indices = block.owners()
    positions = block.places()
    lower_order_counts = _leave_one_out_counts(
        block, 1, np.arange(len(positions)), totals[0]
    )
    is_unknown = lower_order_counts == 0
    scores = (lower_order_counts + 1) / (n_words - block.lengths[doc_indices] + 1)
    for n, ngram_totals in enumerate(totals[1:], 2):
        ngram_ends = np.flatnonzero(positions >= n - 1)
        counts = _leave_one_out_counts(block, n, ngram_ends, ngram_totals)
        scores[ngram_ends] *= backoff
        matched = np.flatnonzero(counts)
        scores[matched] = counts[matched] / lower_order_counts[matched - 1]
        lower_order_counts = counts
    n_docs = len(block.lengths)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": block.lengths,
            "n_unknown": np.bincount(doc_indices[is_unknown], minlength=n_docs),
            "log10_score": np.bincount(doc_indices, np.log10(scores), n_docs).astype(
                np.float64
            ),
        }
    )
