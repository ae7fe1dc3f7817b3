"""Small test corpora and brute-force reference implementations. All texts are synthetic."""

import random
import re
from itertools import combinations

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size",
    "score",
    "shard",
    "component",
    "tokens",
    "draw",
    "pattern",
    "spans",
    "a.b",
)
# Maps each secret type to its regex and minimum value length.
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


def generate_text(seed, n_words, vocabulary=5000):
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéü"
    ]

    def make_word(word_id):
        return "".join(random.Random(word_id).choices(syllables, k=1 + word_id % 3))

    return " ".join(make_word(rng.randrange(vocabulary)) for _ in range(n_words))


def replace_random_words(text, n_edits, seed):
    """Replace ``n_edits`` randomly chosen words with new ones."""
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def make_edge_case_rows(first_id=9000):
    """Return rows with null, empty, blank and very long texts, a duplicate row, a duplicate ID and null IDs."""
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "😀 ß İ x",
        generate_text("long", 60_000),
        "same row",
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (first_id + 3, generate_text("other", 9)),
        (None, generate_text("x", 9)),
        (None, None),
    ]


def make_documents_df(spark, rows, partitions=3):
    """Build a DataFrame from (doc_id, text[, source]) rows, with extra columns to expose name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(partitions)


def tokenize(text):
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    lowered = re.sub("[A-Z]", lambda match: match.group().lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def find_connected_components(nodes, edges):
    """Map each node to its connected component using minimum-label propagation."""
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def shingles(text):
    words = tokenize(text)
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def links_of(sets):
    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]


def near_duplicate_groups(rows):
    """Yield each row's document ID, shingle count and component ID by comparing all pairs."""
    shingle_sets = [shingles(text) for _, text in rows]
    components = find_connected_components(range(len(rows)), links_of(shingle_sets))
    for n, (doc_id, _) in enumerate(rows):
        member_ids = [rows[m][0] for m in components if components[m] == components[n]]
        yield doc_id, len(shingle_sets[n]), min(
            (i for i in member_ids if i is not None), default=None
        )


def find_secret_spans(text):
    spans = [
        (secret_type, *match.span(1))
        for secret_type, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match.group(1)) >= min_length
    ]
    return sorted(
        spans, key=lambda span: (span[1], list(SECRET_PATTERNS).index(span[0]))
    )
