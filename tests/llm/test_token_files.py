import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from ascentry.llm import queries, simple8b, token_files
from ascentry.llm.vocabulary import resolve_tokenizer_path
from ascentry.session import overridden
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_documents,
    add_conflicting_columns,
)
from tests.support import collect_sorted

RUNS_STRATEGY = st.lists(st.tuples(st.integers(0, 64), st.integers(1, 600)), max_size=6)


@settings(max_examples=200, deadline=None)
@given(RUNS_STRATEGY, st.integers(0, 3000), st.integers(0, 3000))
def test_segments_round_trip_in_full_and_by_slice(runs, start, stop):
    rng = np.random.default_rng(start)
    id_runs = [rng.integers(0, 1 << bits, count, np.uint64) for bits, count in runs]
    ids = np.concatenate([np.empty(0, np.uint64), *id_runs])
    segment = simple8b.pack(ids)
    assert simple8b.unpack(segment).tolist() == ids.tolist()
    assert simple8b.unpack(segment, start, stop).tolist() == ids[start:stop].tolist()


def test_segment_binary_layout():
    segment = simple8b.pack(np.array([0, 1, simple8b.ESCAPE_THRESHOLD + 5, 1000]))
    word = 12 << 60 | 1001 << 45 | 0 << 30 | 2 << 15 | 1
    header = b"S8B1" + np.array([4, 1, 1, 1, 480], "<u4").tobytes()
    offsets = np.array([0, 0, 1, 1], "<u4").tobytes()
    assert segment == header + offsets + word.to_bytes(8, "little") + bytes([5])


@pytest.mark.parametrize(
    "value, words", [(0, 8), (2, 16), (1000, 80), (32766, 120), (40000, 2)]
)
def test_packs_maximum_ids_per_word(value, words):
    assert (
        struct.unpack_from(simple8b.HEADER_FORMAT, simple8b.pack(np.full(480, value)))[
            2
        ]
        == words
    )


def test_rejects_invalid_input():
    with pytest.raises(ValueError, match="negative"):
        simple8b.pack(np.array([-1]))
    with pytest.raises(ValueError, match="segment"):
        simple8b.unpack(bytes(40))


def test_token_files_form_one_stream_ordered_by_doc_id(spark, tmp_path):
    tokenizer_path = resolve_tokenizer_path(queries.WORD_BPE_FILE)
    path = str(tmp_path / "tokens")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 400_000),
        *(generate_text(i, 30 * i) for i in range(30)),
    ]
    rows = [(3 * i - 9, text) for i, text in enumerate(texts)]
    rows += [(500, "twice"), (500, "twice"), (None, "z")]
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        token_files.write_tokens(
            add_conflicting_columns(documents(spark, rows[::-1])),
            path,
            tokenizer_path,
            70_000,
        )
    stream, expected = [], []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 70_000]
        expected.append((doc_id, len(stream), ids))
        stream += ids
    assert spark.read.parquet(f"{path}/index").count() > 3
    assert collect_sorted(token_files.read_tokens(spark, path)) == expected

    chunks = collect_sorted(
        token_files.read_token_range(spark, path, 1234, len(stream) - 999)
    )
    assert chunks[0][0] == 1234
    assert [i for _, ids in chunks for i in ids] == stream[1234:-999]
    with pytest.raises(AnalysisException):
        token_files.write_tokens(documents(spark, []), path, tokenizer_path, 1)


def test_empty_corpus_reads_back_empty(spark, tmp_path):
    tokenizer_path = resolve_tokenizer_path(queries.WORD_BPE_FILE)
    token_files.write_tokens(documents(spark, []), str(tmp_path), tokenizer_path, 1)
    assert token_files.read_tokens(spark, str(tmp_path)).collect() == []
    assert token_files.read_token_range(spark, str(tmp_path), 0, 9).collect() == []


def test_packed_token_index_lists_offsets_lengths_and_checksums(spark, sample_data):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_BPE_FILE))
    offset = 0
    expected = []
    for row in load_sample_documents(sample_data):
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        expected.append(
            (row["doc_id"], offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        offset += len(ids)
    assert collect_sorted(queries.packed_token_index(spark, sample_data)) == expected
