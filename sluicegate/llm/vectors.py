"""Executor-side helpers for normalizing embeddings and computing random projections."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_SIGNATURE_BITS = 62


def to_unit_matrix(vectors: list[pa.ListScalar]) -> np.ndarray:
    """Stack finite, non-zero vectors of equal dimension into a matrix with L2-normalized rows."""
    matrix = np.array(
        [vector.values.to_numpy() for vector in vectors], dtype=np.float64
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def iter_group_indices(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
    """Yield each ``group`` in the batch with its row indices."""
    groups = batch["group"].dictionary_encode()
    for group_index, group in enumerate(groups.dictionary.to_pylist()):
        yield group, np.flatnonzero(groups.indices.to_numpy() == group_index)


def lsh_signatures(embedding: Column, n_tables: int, seed: int) -> Column:
    """Return one random-hyperplane LSH signature per hash table, bit-packed into a long."""

    def compute_signatures(embeddings: pa.Array) -> pa.Array:
        signatures = np.zeros((len(embeddings), n_tables), dtype=np.int64)
        dims = embeddings.value_lengths().to_numpy()
        for dim in np.unique(dims):
            rows = np.flatnonzero(dims == dim)
            unit_vectors = to_unit_matrix(list(embeddings.take(rows)))
            rng = np.random.default_rng(seed)
            for table in range(n_tables):
                sign_bits = (
                    unit_vectors @ rng.standard_normal((dim, _SIGNATURE_BITS)) > 0
                )
                signatures[rows, table] = sign_bits @ (1 << np.arange(_SIGNATURE_BITS))
        return pa.ListArray.from_arrays(
            np.arange(0, signatures.size + 1, n_tables), signatures.ravel()
        )

    return F.arrow_udf(compute_signatures, "array<long>")(embedding)
