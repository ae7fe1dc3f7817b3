"""Detect secrets with known patterns and statistical randomness tests, using only Spark SQL.

A candidate is a long token in an encoding commonly used for keys. Three tests check whether it
could have been drawn uniformly from that encoding's alphabet: chi-squared uniformity, runs, and
serial correlation. A candidate is discarded as structured (a name, a path, a counter) only if the
tests reject randomness under false discovery rate (FDR) control among candidates of similar length.
All remaining candidates are reported.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluicegate.functions.arrays import let
from sluicegate.llm.frames import select_id_and_text
from sluicegate.session import materialize

# Span kinds, in tie-breaking order for spans with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "random")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = r"[0-9a-f]{24,}"
_MIN_ASSIGNED_LENGTH = 6

# Character classes per encoding, narrowest encoding first. A token uses the first one that matches.
_DIGITS = string.digits
_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase
ENCODINGS = {
    "hex": (_DIGITS, "abcdef"),
    "upper_hex": (_DIGITS, "ABCDEF"),
    "base32": (_UPPER, "234567"),
    "base36": (_DIGITS, _LOWER),
    "upper_base36": (_DIGITS, _UPPER),
    "base62": (_DIGITS, _UPPER, _LOWER),
    "base64": (_DIGITS + "+/", _UPPER, _LOWER),
    "base64url": (_DIGITS + "-_", _UPPER, _LOWER),
}
# Exclude plain words and numbers: a key mixes digits and letters, or upper and lower case.
_MIXED_CLASSES_PATTERN = r"^(?=.*[0-9])(?=.*[A-Za-z])|^(?=.*[a-z])(?=.+[A-Z])"

_SCAN_BLOCK_SIZE = 256
_STEPS_PER_DECADE = 20


def scan_secrets(
    docs: DataFrame, min_length: int = 20, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Return ``doc_id`` and the detected secret ``spans`` for each input row.

    Spans are sorted by start offset, then in ``SECRET_KINDS`` order. Each has ``start`` and ``end``
    (code points, end exclusive) and a ``kind``:

    - ``assign``: a value of at least 6 characters assigned to a name such as ``password``;
    - ``access``: an access key id;
    - ``hex``: 24 or more lowercase hexadecimal digits;
    - ``random``: a token of at least ``min_length`` characters that passes the randomness tests and
      is not covered by a span of another kind.

    Within each length class, the expected fraction of discarded candidates that are truly random is
    at most ``false_discovery_rate``. Short tokens give weak evidence, so each class has its own
    cutoff, computed from all candidates in the corpus.

    Null or empty text has no spans. Ids may be null or duplicated, other columns are ignored, and
    empty input gives an empty result. Text is never shuffled. A very long text is held in full by a
    single task and takes time linear in its length, regardless of the number of spans.
    """
    text = F.coalesce("text", F.lit(""))
    tokens = _find_regex_matches(text, rf"[A-Za-z0-9+/_-]{{{min_length},}}")
    scanned = select_id_and_text(docs).select(
        "doc_id",
        F.concat(
            _matches_to_spans(
                _find_regex_matches(text, _ASSIGNMENT_PATTERN, group=2),
                "assign",
                _MIN_ASSIGNED_LENGTH,
            ),
            _matches_to_spans(_find_regex_matches(text, _ACCESS_KEY_PATTERN), "access"),
            _matches_to_spans(_find_regex_matches(text, _HEX_PATTERN), "hex"),
        ).alias("known"),
        F.transform(
            F.filter(tokens, lambda t: t["value"].rlike(_MIXED_CLASSES_PATTERN)),
            _score_candidate,
        ).alias("tested"),
    )
    scanned = materialize(scanned, "secret-candidates")
    cutoffs = _benjamini_hochberg_cutoffs(
        scanned.select(F.inline("tested")), false_discovery_rate
    )

    def passes_randomness_tests(token: Column) -> Column:
        is_rejected = token["step"] >= F.try_element_at(cutoffs, token["length_class"])
        return token["step"].isNotNull() & ~F.coalesce(is_rejected, F.lit(False))

    random_spans = _matches_to_spans(
        F.filter("tested", passes_randomness_tests), "random"
    )
    for kind in SECRET_KINDS[:-1]:
        random_spans = _filter_uncovered_candidates(random_spans, F.col("known"), kind)
    sorted_spans = F.sort_array(F.concat("known", random_spans))
    spans = F.transform(
        sorted_spans,
        lambda span: F.struct(
            F.lit(list(SECRET_KINDS))[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return scanned.select("doc_id", spans.alias("spans"))


def randomness_p_value(token: Column) -> Column:
    """Return the p-value for the null hypothesis that the token is uniformly random in its encoding.

    Applies the Bonferroni correction: the smallest p-value is multiplied by the number of tests.
    Returns null if the token matches no encoding.
    """

    def combined_p_value(char_classes: Column) -> Column:
        alphabet = F.array_join(char_classes, "")
        values = F.transform(
            F.split(token, ""), lambda symbol: F.instr(alphabet, symbol) - 1
        )
        n = F.length(token).cast("double")
        k = F.length(alphabet).cast("double")
        p_values = [
            _symbol_uniformity_p_value(token, alphabet, n, k),
            _class_uniformity_p_value(token, char_classes, n, k),
            let(values, lambda v: _runs_test_p_value(v, n, k)),
            let(values, lambda v: _serial_correlation_p_value(v, n, k)),
        ]
        return F.when(
            char_classes.isNotNull(),
            F.least(F.lit(1.0), len(p_values) * F.least(*p_values)),
        )

    matching_encodings = (
        F.when(
            F.translate(token, "".join(char_classes), "") == "",
            F.lit(list(char_classes)),
        )
        for char_classes in ENCODINGS.values()
    )
    return let(F.coalesce(*matching_encodings), combined_p_value)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _cumulative_sums(values: Column) -> Column:
    """Return the prefix sums, computed in small blocks because each append copies the array."""

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def scan_blocks(blocks: Column) -> Column:
        offsets = scan(F.transform(blocks, _array_sum), F.lit(0.0))
        prefix_sums = F.zip_with(
            blocks,
            offsets,
            lambda block, offset: F.slice(scan(block, offset), 2, _SCAN_BLOCK_SIZE),
        )
        return F.flatten(F.array_compact(prefix_sums))

    def split_into_blocks(items: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(items), F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            block_starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE)
        )

    return let(let(values, split_into_blocks), scan_blocks)


def _find_regex_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return ``value``, ``start`` and ``end`` of ``group`` for each leftmost non-overlapping match.

    The group must be a suffix of the match. Offsets are derived from the lengths of the matches and
    the gaps between them.
    """

    def add_offsets(full_matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(full_matches))
        ends = _cumulative_sums(
            F.zip_with(gaps, full_matches, lambda g, m: F.length(g) + F.length(m))
        )
        values = (
            F.regexp_extract_all(text, F.lit(pattern), group) if group else full_matches
        )
        spans = F.zip_with(
            values,
            ends,
            lambda value, end: F.struct(
                value.alias("value"),
                (end - F.length(value)).cast("long").alias("start"),
                end.cast("long").alias("end"),
            ),
        )
        return F.when(F.size(full_matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _matches_to_spans(matches: Column, kind: str, min_length: int = 1) -> Column:
    rank = F.lit(SECRET_KINDS.index(kind)).alias("rank")
    return F.transform(
        F.filter(matches, lambda match: match["end"] - match["start"] >= min_length),
        lambda match: F.struct(
            match["start"].alias("start"), rank, match["end"].alias("end")
        ),
    )


def _filter_uncovered_candidates(
    candidates: Column, known: Column, kind: str
) -> Column:
    """Return the candidates not covered by a known span of the given kind, using a single sort.

    Spans of one kind do not overlap, so only the last span starting at or before a candidate can
    cover it. That span's index is derived from the candidate's index in the merged array minus its
    index among the candidates.
    """

    def drop_covered(spans: Column) -> Column:
        def is_uncovered(candidate: Column, n: Column) -> Column:
            preceding_span = F.get(spans, candidate["place"] - n - 1)
            return F.coalesce(preceding_span["end"] < candidate["end"], F.lit(True))

        merged = F.sort_array(F.concat(spans, candidates))
        indexed = F.transform(merged, lambda span, i: span.withField("place", i))
        indexed_candidates = F.filter(
            indexed, lambda span: span["rank"] != SECRET_KINDS.index(kind)
        )
        return _matches_to_spans(F.filter(indexed_candidates, is_uncovered), "random")

    return let(
        F.filter(known, lambda span: span["rank"] == SECRET_KINDS.index(kind)),
        drop_covered,
    )


def _score_candidate(token: Column) -> Column:
    """Score a candidate, quantizing its p-value to a log-scale ``step`` (rounding p towards 1)."""
    p_value = randomness_p_value(token["value"])
    return F.struct(
        token["start"].alias("start"),
        token["end"].alias("end"),
        F.floor(F.log2(token["end"] - token["start"])).alias("length_class"),
        F.floor(-_STEPS_PER_DECADE * F.log10(p_value + 1e-30)).alias("step"),
    )


def _benjamini_hochberg_cutoffs(candidates: DataFrame, level: float) -> Column:
    """Return a map from length class to the lowest step that Benjamini-Hochberg rejects.

    The procedure runs on a histogram of at most 31 classes by 602 steps, regardless of corpus size.
    """
    histogram = (
        candidates.filter("step IS NOT NULL").groupBy("length_class", "step").count()
    )
    class_window = Window.partitionBy("length_class")
    rank_fraction = F.sum("count").over(class_window.orderBy(F.desc("step"))) / F.sum(
        "count"
    ).over(class_window)
    p_value = F.pow(10, -F.col("step") / _STEPS_PER_DECADE)
    significant = histogram.withColumn(
        "passes", p_value <= level * rank_fraction
    ).filter("passes")
    rows = significant.groupBy("length_class").agg(F.min("step")).collect()
    return F.create_map(*(F.lit(value) for row in rows for value in row)).cast(
        "map<long,long>"
    )


def _normal_tail(z: Column) -> Column:
    """Approximate P(Z > z) for a standard normal Z, within 0.3% (Borjesson and Sundberg, 1979)."""

    def tail(x: Column) -> Column:
        upper = F.exp(-x * x / 2) / (
            2.506628 * (0.661 * F.abs(x) + 0.339 * F.sqrt(x * x + 5.51))
        )
        return F.when(x >= 0, upper).otherwise(1 - upper)

    return let(z, tail)


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the upper-tail probability with the Wilson-Hilferty cube-root transform."""
    variance = 2 / (9 * dof)
    return _normal_tail((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))


def _pearson_statistic(token: Column, bins: Column, n: Column, k: Column) -> Column:
    """Compute Pearson's chi-squared statistic for the token over ``bins``, each a symbol string."""

    def bin_term(bin_symbols: Column) -> Column:
        expected = n * F.length(bin_symbols) / k
        observed = n - F.length(
            F.call_function("translate", token, bin_symbols, F.lit(""))
        )
        return F.pow(observed - expected, 2) / expected

    return _array_sum(F.transform(bins, bin_term))


def _symbol_uniformity_p_value(
    token: Column, alphabet: Column, n: Column, k: Column
) -> Column:
    """Run a chi-squared test over individual symbols.

    Most bins are empty, so the null distribution is fitted by matching three moments.
    """
    variance = 2 * (k - 1) * (n - 1) / n
    scale = (k + 2 * n - 6) / (2 * n)
    dof = variance / (2 * scale * scale)
    statistic = _pearson_statistic(token, F.split(alphabet, ""), n, k)
    return _chi_squared_tail((statistic - k + 1) / scale + dof, dof)


def _class_uniformity_p_value(
    token: Column, char_classes: Column, n: Column, k: Column
) -> Column:
    """Run a chi-squared test over character classes (digits, uppercase, lowercase).

    This retains statistical power for tokens that are too short for the per-symbol test.
    """
    return _chi_squared_tail(
        _pearson_statistic(token, char_classes, n, k), F.size(char_classes) - 1
    )


def _sum_adjacent_pairs(
    values: Column, pair_fn: Callable[[Column, Column], Column]
) -> Column:
    """Sum ``pair_fn`` over all pairs of adjacent values."""
    n_pairs = F.size(values) - 1
    return _array_sum(
        F.zip_with(F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), pair_fn)
    )


def _runs_test_p_value(values: Column, n: Column, k: Column) -> Column:
    """Test for too few or too many runs of symbols from the lower or upper half of the alphabet."""
    n_transitions = _sum_adjacent_pairs(
        values, lambda a, b: ((a < k / 2) != (b < k / 2)).cast("int")
    )
    return 2 * _normal_tail(
        (F.abs(n_transitions - (n - 1) / 2) - 0.5) / F.sqrt((n - 1) / 4)
    )


def _serial_correlation_p_value(values: Column, n: Column, k: Column) -> Column:
    """Test for lag-1 autocorrelation of the symbol values."""
    mean, variance = (k - 1) / 2, (k * k - 1) / 12
    covariance = _sum_adjacent_pairs(values, lambda a, b: (a - mean) * (b - mean))
    return 2 * _normal_tail(F.abs(covariance) / (variance * F.sqrt(n - 1)))
