import os
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from sluicegate.llm import encoders, token_files
from sluicegate.llm.queries import pack_token_ids
from sluicegate.llm.token_files import read_tokens, read_window, write_tokens
from sluicegate.llm.token_format import (
    TokenFile,
    TokenWriter,
    required_bit_width,
    pack_ids,
)
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from tests.support import Tables, assert_same_rows, collect_rows, sample_dir


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode(name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@given(
    st.integers(1, 32),
    st.lists(st.integers(0, 2**32 - 1)),
    st.integers(0, 20),
    st.integers(0, 20),
)
def test_any_range_round_trips_at_any_bit_width(bits, values, start, count):
    ids = np.array(values, dtype=np.uint32) >> np.uint32(32 - bits)
    stream = pa.BufferOutputStream()
    assert len(pack_ids(ids, bits)) == -(-len(ids) * bits // 8)
    writer = TokenWriter(stream, bits, block_ids=5)
    writer.append(pa.array([7, None], pa.int64()), np.array([len(ids), 0]), ids)
    writer.finish()
    file = TokenFile(pa.BufferReader(stream.getvalue()))
    assert (
        file.read(start, start + count).tolist() == ids[start : start + count].tolist()
    )
    assert file.doc_ids.to_pylist() == [7, None]


def test_bit_width_is_minimal_and_overflow_raises():
    assert [required_bit_width(size) for size in (1, 2, 3, 32_768, 49_408, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack_ids(np.array([8]), 3)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_tokens_round_trip_in_doc_id_order(spark, tmp_path, monkeypatch, name, by_word):
    monkeypatch.setattr(token_files, "_SLICE_BYTES", 2000)
    monkeypatch.setattr(encoders, "_KNOWN_WORDS", 300)
    edge_case_texts = ["It'S <|endoftext|>x é ́a b\x1cc ΟΔΟΣ 'll", "\x85 \x00 12,5"]
    rows = [
        *enumerate([*(generate_text(n, n) for n in range(150)), *edge_case_texts], -20),
        *make_edge_case_rows(),
    ]
    output_dir = str(tmp_path / "token files")
    write_tokens(
        make_documents_df(spark, rows),
        output_dir,
        tokenizer_path(name),
        2,
        by_word,
        file_ids=1500,
    )
    stored_rows = sorted(
        collect_rows(read_tokens(spark, output_dir)), key=lambda row: row[1]
    )
    expected = zip(
        (doc_id for doc_id, _ in rows), encode(name, (text for _, text in rows))
    )
    assert_same_rows([(doc_id, ids) for doc_id, _, ids in stored_rows], expected)
    doc_ids, starts, ids = zip(*stored_rows)
    assert list(doc_ids) == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id)
    )
    assert list(starts) == [0, *np.cumsum(list(map(len, ids)))[:-1]]
    assert (
        read_window(spark, output_dir, 1000, 9000).tolist()
        == list(chain(*ids))[1000:10_000]
    )


@pytest.fixture(scope="module")
def word_tokenizer():
    return Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def word_encoder(word_tokenizer):
    return encoders.CachedWordEncoder(word_tokenizer)


latin_chars = st.characters(max_codepoint=0x36F) | st.sampled_from("aAs' \n")


@settings(max_examples=500, deadline=None)
@given(st.lists(st.none() | st.text() | st.text(latin_chars), max_size=5))
def test_cached_word_encoder_matches_text_encoder(word_tokenizer, word_encoder, texts):
    texts = pa.array(texts, pa.string())
    assert word_encoder.encode(texts) == encoders.TextEncoder(word_tokenizer).encode(
        texts
    )


def test_cached_word_encoder_handles_hash_collisions(word_tokenizer, monkeypatch):
    monkeypatch.setattr(
        encoders, "hashes_of", lambda words: np.zeros(len(words), dtype=np.uint64)
    )
    texts = pa.array(["one two one"])
    expected = encoders.TextEncoder(word_tokenizer).encode(texts)
    assert encoders.CachedWordEncoder(word_tokenizer).encode(texts) == expected


def test_ignores_files_from_failed_task_attempts(spark, tmp_path, monkeypatch):
    class FlakyWriter(TokenWriter):
        def finish(self):
            n_documents = super().finish()
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("made-up loss of an executor")
            return n_documents

    monkeypatch.setattr(token_files, "TokenWriter", FlakyWriter)
    docs = make_documents_df(spark, [(n, "word") for n in range(40)])
    write_tokens(docs, str(tmp_path), tokenizer_path("word_bpe_49k.json"), 2)
    stored_df = read_tokens(spark, str(tmp_path)).select("doc_id", "start")
    assert_same_rows(collect_rows(stored_df), [(n, 2 * n) for n in range(40)])
    n_manifest_entries = spark.read.parquet(f"{tmp_path}/manifest").count()
    assert len(list(tmp_path.glob("*.bin"))) == 2 * n_manifest_entries


def test_rejects_invalid_writes_and_handles_empty_input(spark, tmp_path):
    empty_df = make_documents_df(spark, [])
    path = tokenizer_path("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="white space"):
        write_tokens(empty_df, str(tmp_path), path, 2, by_word=True)
    write_tokens(empty_df, str(tmp_path), path, 2)
    assert read_tokens(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_tokens(empty_df, str(tmp_path), path, 2)


def test_sample_checksums_match_reference(spark):
    docs = sorted(
        Tables(sample_dir("sf0.001"))["documents"], key=lambda doc: doc["doc_id"]
    )
    expected, start = [], 0
    for doc, ids in zip(
        docs, encode("word_bpe_49k.json", (doc["text"] for doc in docs))
    ):
        expected.append(
            (doc["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        start += len(ids)
    assert_same_rows(
        collect_rows(pack_token_ids(spark, sample_dir("sf0.001"))), expected
    )
