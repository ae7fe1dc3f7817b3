"""Executor-side helpers for working with Arrow batches and numpy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = ord(" ")


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield row slices with at most ``max_bytes`` of text. An oversized row gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(end_offsets):
        offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, offset + max_bytes, side="right")),
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to limit the byte size of the ``text`` column in each."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts of Arrow scalars, which avoids copying large values."""
    for batch in batches:
        for values in zip(*batch.columns):
            yield dict(zip(batch.schema.names, values))


def run_start_mask(sorted_keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element of each run of equal keys."""
    is_start = np.ones(len(sorted_keys), dtype=bool)
    is_start[1:] = sorted_keys[1:] != sorted_keys[:-1]
    return is_start


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    non_empty = pc.greater(pc.binary_length(words), 0)
    text_indices = pc.list_parent_indices(word_lists).filter(non_empty).to_numpy()
    return words.filter(non_empty), np.bincount(text_indices, minlength=len(texts))


class NormalizedText:
    """Lowercased texts concatenated into a single array of code points.

    Each run of non-alphanumeric characters is collapsed to one space. Every text is padded with a
    space on both sides and followed by ``gap`` zeros.
    """

    def __init__(self, texts: Iterable[str | None], gap: int):
        padded = [f" {text or ''} {' ' * gap}" for text in texts]
        raw_codes = np.frombuffer("".join(padded).encode("utf-32-le"), dtype=np.uint32)
        lengths = np.array([len(text) for text in padded], dtype=np.int64)
        self._ends = np.cumsum(lengths)
        self._starts = self._ends - lengths
        self._lengths = lengths - gap - 2

        counts = np.bincount(raw_codes)
        translation_table = np.full(len(counts), SPACE, dtype=np.uint32)
        for code in np.flatnonzero(counts).tolist():
            if chr(code).isalnum():
                translation_table[code] = ord(chr(code).lower()[0])
        codes = translation_table.take(raw_codes)
        codes[concat_ranges(self._ends - gap, np.full(len(padded), gap))] = 0
        self._kept = np.flatnonzero((codes != SPACE) | run_start_mask(codes))
        self.codes = codes.take(self._kept)

    def owners(self, positions: np.ndarray | slice) -> np.ndarray:
        """Return the index of the source text for each position in ``codes``."""
        return np.searchsorted(self._ends, self._kept[positions], side="right")

    def lengths(self) -> np.ndarray:
        """Return the length of each text in ``codes``, including its padding and gap."""
        return np.diff(np.searchsorted(self._kept, self._ends), prepend=0)

    def offsets(self, positions: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Map ``positions`` to code point offsets in the original texts at ``text_indices``."""
        raw_positions = self._kept[np.clip(positions, 0, len(self._kept) - 1)]
        return np.clip(
            raw_positions - self._starts[text_indices] - 1,
            0,
            self._lengths[text_indices],
        )


def _to_byte_strings(texts: pa.Array) -> np.ndarray:
    # Converting via numpy is ten times as fast as ``to_pylist``.
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hashes_of(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word's bytes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, _to_byte_strings(words)), np.uint64, len(words)
    )


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings, replacing nulls with "" and invalid UTF-8 with U+FFFD."""
    return [
        text.decode(errors="replace") if text else ""
        for text in _to_byte_strings(texts)
    ]


def iter_ngram_hashes(codes: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    """For n from 1 to ``max_n``, yield the 32-bit hashes of the n-grams at each position."""
    hashes = np.zeros(len(codes) + 1, dtype=np.uint32)
    for n in range(max_n):
        hashes = hashes[:-1] ^ codes[n:]
        hashes *= np.uint32(0x9E3779B1)
        yield hashes
