"""Executor-side encoders that convert text to token ids, either whole or word by word."""

import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sluicegate.llm.batches import hashes_of, split_words, to_python_strings

_KNOWN_WORDS = 2_000_000
_WORD_BATCH_SIZE = 5_000
_WHITESPACE_PROBE = "It's  a\ttest,\r\n of 12 spécial\x0b \u0301words. "
# Latin letters only; the range stops before the combining diacritical marks.
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def is_whitespace_invariant(tokenizer: Tokenizer) -> bool:
    """Return whether a probe text encodes to the same ids whole as it does word by word."""
    text_ids, *word_ids = _encode(
        tokenizer, [_WHITESPACE_PROBE, *_WHITESPACE_PROBE.split()]
    )
    return text_ids == list(chain(*word_ids))


def _encode(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoded.ids
        for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _to_list_array(ids: list[list[int]]) -> pa.ListArray:
    return pa.array(ids, pa.list_(pa.uint32()))


class TextEncoder:
    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return _to_list_array(_encode(self._tokenizer, to_python_strings(texts)))


class _LatinWordEncoder:
    """Fast path that passes words containing only Latin letters directly to the tokenizer's model.

    Normalization and pre-tokenization are two thirds of the per-word cost, and for these words they
    reduce to a character mapping, which is derived from the tokenizer. The fast path is disabled if
    it disagrees with the tokenizer on a probe of these letters, or an added token consists of them.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        pieces = {letter: self._pieces(f"a{letter}a") for letter in _LATIN_LETTERS}
        self._images = {
            ord(c): parts[0][1:-1] for c, parts in pieces.items() if len(parts) == 1
        }
        letters = "".join(map(chr, self._images))
        self._is_plain = re.compile(f"[{letters}]+" if letters else "(?!)").fullmatch
        probes = [*letters, letters, letters[::-1]]
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        if self.encode(probes) != _encode(tokenizer, probes) or any(
            map(self._is_plain, added_tokens)
        ):
            self._is_plain = re.compile("(?!)").fullmatch

    def _pieces(self, word: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        word = normalizer.normalize_str(word) if normalizer else word
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(word)]
            if pre_tokenizer
            else [word]
        )

    def encode(self, words: list[str]) -> list[list[int]]:
        tokenize = self._model.tokenize
        char_map = self._images
        latin_mask = list(map(self._is_plain, words))
        fallback_words = [
            word for word, is_latin in zip(words, latin_mask) if not is_latin
        ]
        fallback_ids = iter(_encode(self._tokenizer, fallback_words))
        return [
            (
                [token.id for token in tokenize(word.translate(char_map))]
                if is_latin
                else next(fallback_ids)
            )
            for word, is_latin in zip(words, latin_mask)
        ]


class CachedWordEncoder:
    """Encoder that caches token ids per word and clears the cache when it exceeds its size limit."""

    def __init__(self, tokenizer: Tokenizer):
        self._whole = TextEncoder(tokenizer)
        self._plain = _LatinWordEncoder(tokenizer)
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), _to_list_array([])
        # Sorted word hashes, and the index into ``_words`` for each hash.
        self._hashes, self._places = np.zeros(0, dtype=np.uint64), np.zeros(
            0, dtype=np.int32
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if len(self._words) > _KNOWN_WORDS:
            self._forget()
        words, counts = split_words(texts.cast(pa.string()))
        words = words.dictionary_encode()
        cache_indices = self._learn(words.dictionary)
        if pc.any(
            pc.not_equal(self._words.take(cache_indices), words.dictionary)
        ).as_py():
            # Hash collision: fall back to encoding the full texts.
            return self._whole.encode(texts)
        token_ids = self._ids.take(cache_indices).take(words.indices)
        offsets = token_ids.offsets.take(np.append(0, counts.cumsum()))
        return pa.ListArray.from_arrays(offsets, token_ids.values)

    def _learn(self, distinct_words: pa.Array) -> np.ndarray:
        """Encode and cache unseen words, and return the cache index of every input word."""
        hashes, first_indices, inverse = np.unique(
            hashes_of(distinct_words), return_index=True, return_inverse=True
        )
        positions = np.searchsorted(self._hashes, hashes)
        is_new = positions == np.searchsorted(self._hashes, hashes, side="right")
        new_words = distinct_words.take(first_indices[is_new])
        batches = (
            new_words[start : start + _WORD_BATCH_SIZE]
            for start in range(0, len(new_words), _WORD_BATCH_SIZE)
        )
        ids = [
            _to_list_array(self._plain.encode(to_python_strings(batch)))
            for batch in batches
        ]

        new_indices = np.arange(len(self._words), len(self._words) + len(new_words))
        self._places = np.insert(self._places, positions[is_new], new_indices)
        self._hashes = np.insert(self._hashes, positions[is_new], hashes[is_new])
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *ids])
        return self._places[positions + np.cumsum(is_new) - is_new][inverse]
