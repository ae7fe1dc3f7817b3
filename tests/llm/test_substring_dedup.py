import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sluicegate.llm import ngram_counts, substring_dedup
from sluicegate.llm.queries import remove_repeated_substrings
from sluicegate.llm.substring_dedup import remove_repeated_passages
from sluicegate.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import Tables, assert_same_rows, collect_rows, sample_dir

SYMBOL_LISTS = st.lists(st.sampled_from([-(2**63), 0, 2**63 - 1]), max_size=12)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force(rows, n=13):
    """Yield each row's ID, word count and retained words, using an index of all n-grams."""

    def get_ngrams(words):
        return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(split_words(text)) if doc_id is not None else []:
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        words, removed = split_words(text), set()
        for start, ngram in enumerate(get_ngrams(words) if doc_id is not None else []):
            if min_doc_ids[ngram] < doc_id:
                removed.update(range(start, start + n))
        yield doc_id, len(words), [
            word for i, word in enumerate(words) if i not in removed
        ]


def assert_matches_brute_force(spark, rows, n=13):
    deduped_df = remove_repeated_passages(make_documents_df(spark, rows), n)
    actual = collect_rows(deduped_df.select("doc_id", "n_words", "n_removed", "text"))
    assert_same_rows(
        [(*counts, split_words(text)) for *counts, text in actual],
        [
            (doc_id, n_words, n_words - len(retained), retained)
            for doc_id, n_words, retained in brute_force(rows, n)
        ],
    )


@given(
    st.lists(st.tuples(st.integers(-3, 3), SYMBOL_LISTS), max_size=5),
    SYMBOL_LISTS,
    st.integers(-3, 4),
)
def test_matching_statistics_match_brute_force_suffix_search(
    sequences, query, doc_id_limit
):
    substrings = {
        tuple(symbols[a:b])
        for doc_id, symbols in sequences
        for a in range(len(symbols))
        for b in range(a, len(symbols) + 1)
        if doc_id < doc_id_limit
    }
    expected = [
        max(
            (n for n in range(end + 1) if tuple(query[end - n : end]) in substrings),
            default=0,
        )
        for end in range(1, len(query) + 1)
    ]
    original = SuffixAutomaton.of(
        (doc_id, np.array(s, dtype=np.int64)) for doc_id, s in sequences
    )
    automaton = SuffixAutomaton.unpacked(pa.array(original.packed()))
    assert (
        automaton.matching_statistics(np.array(query, np.int64), doc_id_limit)
        == expected
    )


def test_removes_maximal_spans_and_preserves_remaining_formatting(spark):
    rows = [
        (1, "a b c d e f"),
        (2, " X\ta b  c\nY b c d e\r\nZ a b"),
        (3, "A B C a b Y b c"),
        (4, "p q r p q r"),
        (5, "a b c d e f"),
        (6, None),
    ]
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, rows), min_words=3
    ).orderBy("doc_id")
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "source",
        *CONFLICTING_COLUMNS,
        "n_words",
        "n_removed",
        "removed",
    ]
    assert [
        (row.text, [tuple(span) for span in row.removed])
        for row in deduped_df.collect()
    ] == [
        ("a b c d e f", []),
        (" X\tY Z a b", [(1, 4), (5, 9)]),
        ("A B C a b ", [(5, 8)]),
        ("p q r p q r", []),
        ("", [(0, 6)]),
        (None, []),
    ]


def make_mixed_corpus():
    """Build rows with exact and near duplicates, a frequent passage, and 12/13-word overlaps."""
    common = generate_text("common", 30)
    base = generate_text("base", 120)
    texts = [
        f"{generate_text(n, 20, 3)} {common} {generate_text(-n, 20, 3)}"
        for n in range(100)
    ]
    texts += [replace_random_words(base, 2, n) for n in range(60)] + [
        generate_text("copied", 40)
    ] * 50
    texts += [generate_text(n, 50) for n in range(60)]
    texts += [
        f"x {' '.join(generate_text(n, 50).split()[5 : 17 + n % 2])} y"
        for n in range(30)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, -100))


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 9_000, 1 << 25], ids=["none", "some", "all"]
)
def test_result_is_independent_of_sharding_and_broadcast_threshold(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(ngram_counts, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(substring_dedup, "SHARD_WORDS", 500)
    monkeypatch.setattr(substring_dedup, "TILE_WORDS", 700)
    monkeypatch.setattr(substring_dedup, "BROADCAST_BYTES", broadcast_bytes)
    assert_matches_brute_force(spark, make_mixed_corpus())


@pytest.mark.parametrize("min_words", [1, 6])
def test_small_vocabulary_matches_brute_force(spark, min_words):
    rng = random.Random(min_words)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randrange(30)))) for n in range(80)]
    assert_matches_brute_force(spark, rows, min_words)


def test_edge_case_rows_match_brute_force(spark):
    long_text = generate_text("long", 60_000)
    repeated = generate_text("twice", 20)
    rows = [
        (1, repeated),
        (1, repeated),
        (2, repeated),
        (2, f"x y {repeated}"),
        (None, repeated),
        (2**62, long_text),
    ]
    assert_matches_brute_force(
        spark,
        rows
        + make_edge_case_rows()
        + [(9500, replace_random_words(long_text, 3_000, 0))],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, generate_text(1, 20)), (2, generate_text(2, 20))]]
)
def test_corpus_without_duplicates_is_unchanged(spark, rows):
    assert_matches_brute_force(spark, rows)


def test_sample_documents_match_brute_force(spark):
    rows = [(row["doc_id"], row["text"]) for row in Tables(sample_dir())["documents"]]
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(retained),
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for doc_id, n_words, retained in brute_force(rows)
    ]
    assert_same_rows(
        collect_rows(remove_repeated_substrings(spark, sample_dir())), expected
    )
