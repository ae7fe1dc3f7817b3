"""Binary file format for token ids: fixed-width bit-packed blocks followed by an index.

    blocks         ``block_ids`` token ids each (the last may have fewer); LSB first, byte-padded
    block offsets  int64, one per block plus the end offset
    documents      (int64 doc_id, bool has_id, int64 n_tokens) per document, ordered by doc_id
    footer         magic bytes, uint32 bits, uint32 block_ids, int64 n_tokens, int64 n_documents

All numbers are little-endian. Any token range is stored contiguously and can be decoded with a few
vectorized operations.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

IDS_PER_BLOCK = 1 << 16

# These bit widths match native integer types, so no bit shifting is needed.
_WORD_WIDTHS = (8, 16, 32)
_MAGIC = b"BITPACK1"
_FOOTER_FORMAT = "<8sIIqq"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to store any token id below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_ids(token_ids: np.ndarray, bit_width: int) -> bytes:
    if len(token_ids) and int(token_ids.max()) >> bit_width:
        raise ValueError(f"Id {token_ids.max()} does not fit into {bit_width} bits")
    if bit_width in _WORD_WIDTHS:
        return token_ids.astype(f"<u{bit_width // 8}").tobytes()
    id_bytes = token_ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    id_bits = np.unpackbits(id_bytes, axis=1, count=bit_width, bitorder="little")
    return np.packbits(id_bits, bitorder="little").tobytes()


def unpack_ids(packed: bytes, bit_width: int, count: int) -> np.ndarray:
    if bit_width in _WORD_WIDTHS:
        return np.frombuffer(packed, f"<u{bit_width // 8}", count).astype(np.uint32)
    # View an int64 at every byte offset; each one fully contains any field starting in that byte.
    windows = np.ndarray(
        len(packed) + 1, dtype="<i8", buffer=packed + bytes(8), strides=1
    )
    bit_offsets = np.arange(count) * bit_width
    return (
        windows[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << bit_width) - 1
    ).astype(np.uint32)


class TokenWriter:
    """Streaming token file writer that buffers only the index and at most one block of tokens."""

    def __init__(
        self, stream: pa.NativeFile, bit_width: int, block_ids: int = IDS_PER_BLOCK
    ):
        self._stream = stream
        self._bits = bit_width
        self._block_ids = block_ids
        self._pending = np.zeros(0, dtype=np.uint32)
        self._offsets = [0]
        self._documents = [np.zeros(0, dtype=_DOCUMENT_DTYPE)]
        self.n_tokens = 0

    def append(
        self, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        documents = np.zeros(len(lengths), dtype=_DOCUMENT_DTYPE)
        documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
        documents["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        documents["n_tokens"] = lengths
        self._documents.append(documents)
        self.n_tokens += len(token_ids)
        self._pending = np.concatenate([self._pending, token_ids])
        while len(self._pending) >= self._block_ids:
            self._write_block()

    def finish(self) -> int:
        """Write the index, close the stream, and return the number of documents."""
        if len(self._pending):
            self._write_block()
        documents = np.concatenate(self._documents)
        footer_fields = (
            _MAGIC,
            self._bits,
            self._block_ids,
            self.n_tokens,
            len(documents),
        )
        footer = struct.pack(_FOOTER_FORMAT, *footer_fields)
        with self._stream as stream:
            stream.write(
                np.array(self._offsets, "<i8").tobytes() + documents.tobytes() + footer
            )
        return len(documents)

    def _write_block(self) -> None:
        block, self._pending = np.split(self._pending, [self._block_ids])
        self._offsets.append(
            self._offsets[-1] + self._stream.write(pack_ids(block, self._bits))
        )


class TokenFile:
    """Random-access reader for a token file.

    ``starts`` holds each document's token offset, followed by the total token count.
    """

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        footer_offset = stream.size() - _FOOTER_BYTES
        footer = (
            stream.read_at(_FOOTER_BYTES, footer_offset) if footer_offset >= 0 else b""
        )
        if not footer.startswith(_MAGIC):
            raise ValueError("Not a complete token file")
        _, self.bits, self._block_ids, self.n_tokens, n_documents = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        n_offsets = -(-self.n_tokens // self._block_ids) + 1
        index_size = 8 * n_offsets + _DOCUMENT_DTYPE.itemsize * n_documents
        index = stream.read_at(index_size, footer_offset - index_size)
        self._offsets = np.frombuffer(index, "<i8", n_offsets)
        documents = np.frombuffer(index, _DOCUMENT_DTYPE, offset=8 * n_offsets)
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.starts = np.append(0, np.cumsum(documents["n_tokens"]))

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, clamped to the bounds of the file."""
        start, stop = max(start, 0), min(stop, self.n_tokens)
        first_block = start // self._block_ids
        blocks = [
            self._block(n)
            for n in range(first_block, -(-stop // self._block_ids))
            if start < stop
        ]
        token_ids = np.concatenate([np.zeros(0, dtype=np.uint32), *blocks])
        return token_ids[
            start - first_block * self._block_ids : stop - first_block * self._block_ids
        ]

    def document_runs(self, max_tokens: int) -> Iterator[slice]:
        """Yield slices of consecutive whole documents totaling at most ``max_tokens`` tokens.

        A document that exceeds the limit gets its own slice.
        """
        start = 0
        while start < len(self.doc_ids):
            max_stop = (
                np.searchsorted(
                    self.starts, self.starts[start] + max_tokens, side="right"
                )
                - 1
            )
            stop = max(start + 1, int(max_stop))
            yield slice(start, stop)
            start = stop

    def _block(self, n: int) -> np.ndarray:
        start, end = self._offsets[n : n + 2].tolist()
        count = min(self._block_ids, self.n_tokens - n * self._block_ids)
        return unpack_ids(self._stream.read_at(end - start, start), self.bits, count)
