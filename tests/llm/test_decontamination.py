import random
import re

import numpy as np
import pyarrow as pa

from sluicegate.llm import decontamination
from sluicegate.llm.decontamination import (
    MatchConfig,
    build_contamination_report,
    decontaminate,
    find_leaks,
)
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_rows

BENCHMARK_ITEMS = [(n, generate_text(f"item{n}", 6 + 5 * n)) for n in range(6)] + [
    (6, None),
    (7, ""),
    (8, "yes"),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


def fold(text):
    return re.sub(r"[\W_]+", " ", (text or "").lower()).strip()


def min_edit_distance(passages, text):
    """Return the minimum edit distance between any passage and any substring of the text, using full DP."""
    code_points = np.array([ord(c) for c in f" {text} "])
    positions = np.arange(len(text) + 3)
    costs = np.zeros((len(passages), len(positions)), dtype=int)
    for row, passage_codes in enumerate(
        np.array([list(map(ord, p)) for p in passages]).T, 1
    ):
        costs[:, 1:] = np.minimum(
            costs[:, :-1] + (code_points != passage_codes[:, None]), costs[:, 1:] + 1
        )
        costs[:, 0] = row
        costs = np.minimum.accumulate(costs - positions, axis=1) + positions
    return int(costs.min())


def brute_force(rows, config):
    for item_id, item in ((item_id, fold(text)) for item_id, text in BENCHMARK_ITEMS):
        length = min(len(item), config.passage_chars)
        passages = [
            item[start : start + length] for start in range(len(item) - length + 1)
        ]
        if len(item) < config.exact_below:
            passages = [f" {item} "]
        for doc_id, text in rows if item else []:
            edits = min_edit_distance(passages, fold(text))
            if edits <= config.budget(length):
                yield doc_id, item_id, edits


def corrupt_text(text, error_rate, rng):
    def corrupt_char(char):
        return rng.choice(["", "x", char + "y"]) if rng.random() < error_rate else char

    return "".join(map(corrupt_char, text))


def test_leaks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_SCAN_CHARS", 500)
    monkeypatch.setattr(decontamination, "INDEX_CHARS", 400)
    rng = random.Random(0)
    rows = [
        (
            n,
            f"{generate_text(n, n % 7)} {corrupt_text(BENCHMARK_ITEMS[n % 6][1], n / 700, rng)} {generate_text(-n, n % 5)}",
        )
        for n in range(180)
    ]
    midpoint = len(BENCHMARK_ITEMS[2][1]) // 2
    rows += [
        (200, BENCHMARK_ITEMS[2][1][:midpoint]),
        (201, BENCHMARK_ITEMS[2][1][midpoint:]),
        (202, "yes"),
    ]
    expected = list(brute_force(rows, MatchConfig()))
    assert 60 < len(expected) < 170
    leaks_df = find_leaks(
        make_documents_df(spark, rows, partitions=1), make_benchmark_df(spark)
    )
    assert_same_rows(
        collect_rows(leaks_df.select("doc_id", "item_id", "edits")), expected
    )


def test_finds_passage_at_any_offset_in_benchmark_item(spark):
    # Synthetic data: random letters without spaces, and excerpts with 0, 6 and 7 substitutions.
    item = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxy", k=200))
    rows, expected = [], []
    for start in range(len(item) - 63):
        for edits in (0, 6, 7):
            excerpt = list(item[start : start + 64])
            excerpt[7 : 8 * edits : 8] = "z" * edits
            rows.append((len(rows), "".join(excerpt)))
            expected += [(rows[-1][0], edits)] * (edits <= 6)
    leaks_df = find_leaks(
        make_documents_df(spark, rows), make_benchmark_df(spark, [(1, item)])
    )
    assert_same_rows(collect_rows(leaks_df.select("doc_id", "edits")), expected)


def test_reports_leak_span_when_case_and_spacing_differ(spark):
    prefix = generate_text("before", 50_000) + " 😀: "
    leak = BENCHMARK_ITEMS[5][1].upper().replace(" ", ",\n ")
    docs_df = make_documents_df(
        spark, [(1, f"{prefix}{leak}. {generate_text('after', 9)}")]
    )
    expected = [(1, 5, len(prefix), len(prefix) + len(leak), 0, 64)]
    assert collect_rows(find_leaks(docs_df, make_benchmark_df(spark))) == expected


def test_short_items_require_exact_whole_word_match(spark):
    below_limit = "abcdefghijk mnopqrstuvw"
    at_limit = "zyxwvutsrqp nmlkjihgfedc"
    items = [
        "Who wrote Middlemarch?",
        "谁写了红楼梦？",
        "(12 + 7) * (3 - 1) = ?",
        "Q",
        "++",
    ]
    items += [below_limit, at_limit]
    expected_by_text = {
        "Quiz: WHO wrote  middlemarch": [(0, 6, 28, 21)],
        "请问谁写了红楼梦这本书": [(1, 2, 8, 6)],
        "(12 + 7) * (3 - 1) = 38": [(2, 1, 17, 8)],
        "q": [(3, 0, 1, 1)],
        f"x {below_limit}": [(5, 2, 25, 23)],
        at_limit.replace("r", "a"): [(6, 0, 24, 24)],
        "Who wrote Middlemarchers? ++ 112 + 7 * 3 - 1": [],
        below_limit.replace("r", "a"): [],
    }
    docs_df = make_documents_df(spark, list(enumerate(expected_by_text)), partitions=1)
    leaks_df = find_leaks(
        docs_df, make_benchmark_df(spark, list(enumerate(items)))
    ).drop("edits")
    expected = [
        (n, *leak)
        for n, doc_leaks in enumerate(expected_by_text.values())
        for leak in doc_leaks
    ]
    assert_same_rows(collect_rows(leaks_df), expected)


def test_edge_case_rows_are_not_flagged_or_dropped(spark):
    docs_df = make_documents_df(
        spark,
        [
            *make_edge_case_rows(),
            (1, f"{BENCHMARK_ITEMS[3][1]} {BENCHMARK_ITEMS[4][1]}"),
        ],
    )
    clean_rows = [(doc_id, False, 0, None, None) for doc_id, _ in make_edge_case_rows()]
    assert_same_rows(
        collect_rows(build_contamination_report(docs_df, make_benchmark_df(spark))),
        [*clean_rows, (1, True, 2, 0, 64)],
    )
    decontaminated_df = decontaminate(docs_df, make_benchmark_df(spark))
    assert_same_rows(
        collect_rows(decontaminated_df),
        collect_rows(make_documents_df(spark, make_edge_case_rows())),
    )


def test_empty_tables(spark):
    assert (
        build_contamination_report(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).count()
        == 0
    )
    assert decontaminate(
        make_documents_df(spark, make_edge_case_rows()), make_benchmark_df(spark, [])
    ).count() == len(make_edge_case_rows())


def test_chunked_search_of_repetitive_text_matches_single_pass(monkeypatch):
    items = [(1, "ha " * 60), (2, generate_text("item", 40))]
    texts = [
        "ha " * 400,
        f"{generate_text('a', 90)} {items[1][1]} {'ha ' * 30}",
        generate_text("b", 200),
        None,
    ]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    index = decontamination._PassageIndex(items, decontamination.MatchConfig())

    def search_leaks():
        return sorted(zip(*index.search(batch).to_pydict().values()))

    single_pass_leaks = search_leaks()
    assert [leak[:2] for leak in single_pass_leaks] == [(0, 1), (1, 1), (1, 2)]
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 50)
    for expected, actual in zip(single_pass_leaks, search_leaks(), strict=True):
        assert (expected[:2], expected[4]) == (actual[:2], actual[4])
        assert abs(expected[2] - actual[2]) <= 6 and abs(expected[3] - actual[3]) <= 6
