from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ascentry.llm import bpe, queries
from ascentry.llm.batches import RaggedArray, as_list
from ascentry.llm.vocabulary import WordEncoder, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_documents,
    add_conflicting_columns,
)
from tests.support import collect_sorted, create_df, get_physical_plan

TEXT_FRAGMENTS = [
    *" \n\t\r'.1aZé漢😀\u00a0\u0085\u2003\u3000\u0301\x1c",
    "'s",
    "'ll",
    "<|endoftext|>",
    "the",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8")).map(
        "".join
    )
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.BYTE_BPE_FILE)


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


def whole(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def to_ragged(texts):
    return RaggedArray.from_bytes(pa.array(texts, pa.string()))


@pytest.mark.parametrize("name", [queries.BYTE_BPE_FILE, queries.WORD_BPE_FILE])
def test_word_encoding_matches_full_text_encoding(spark, name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = WordEncoder(spark, tokenizer)

    @settings(max_examples=300, deadline=None)
    @given(TEXTS_STRATEGY | st.just(EDGE_CASE_TEXTS))
    def check(texts):
        ids = encoder.encode(to_ragged(texts)).to_lists().to_pylist()
        assert ids == [whole(tokenizer, text) for text in texts]

    check()


def test_repairs_chunk_boundaries_at_any_offset(spark, tokenizer):
    encoder = WordEncoder(spark, tokenizer)
    token_sizes = bpe.token_bytes(tokenizer).sizes()

    @settings(max_examples=300, deadline=None)
    @given(TEXTS_STRATEGY | st.just(["a <|end", "oftext|", "> they'", "ll  ", " go"]))
    def check(chunks):
        ids = np.array(
            [i for chunk in chunks for i in whole(tokenizer, chunk)], encoder.dtype
        )
        text = "".join(chunks)
        boundaries = to_ragged(chunks).offsets[1:-1]
        repaired = bpe.repair_chunk_boundaries(
            to_ragged([text]), boundaries, ids, encoder, token_sizes
        )
        assert repaired.values.tolist() == whole(tokenizer, text)

    check()


def test_chunking_is_independent_of_passage_offset():
    passage = generate_text(1, 2000)
    standalone_chunks, embedded_chunks = (
        as_list(bpe.split_into_chunks(to_ragged(texts), 128).to_bytes())
        for texts in (
            [passage],
            ["before", f"{generate_text(2, 33)}{passage}{generate_text(3, 10)}"],
        )
    )
    assert len(standalone_chunks) > 50
    assert set(standalone_chunks[2:-1]) <= set(embedded_chunks)


@pytest.mark.parametrize("chunk_bytes", [24, 512])
def test_chunked_encoding_matches_full_text_encoding(
    spark, path, tokenizer, chunk_bytes
):
    shared_text = generate_text(0, 600)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(i, 7 * i) + shared_text + generate_text(-i, 9)
            for i in range(12)
        ),
    ]
    rows = [
        *enumerate(texts),
        (50, generate_text(5, 400_000)),
        (None, shared_text),
        (None, "b"),
        (4, "again"),
    ]
    rows += [(60, shared_text)] * 3
    encoded = bpe.encode(
        add_conflicting_columns(documents(spark, rows)), path, chunk_bytes
    )
    expected = [(doc_id, whole(tokenizer, text), text or "") for doc_id, text in rows]
    assert collect_sorted(bpe.decode(encoded, path)) == collect_sorted(expected)


def test_shared_passage_is_encoded_once(spark, path, monkeypatch):
    encoded_bytes = spark.sparkContext.accumulator(0)

    class CountingEncoder(WordEncoder):
        def encode(self, texts):
            encoded_bytes.add(len(texts.values))
            return super().encode(texts)

    monkeypatch.setattr(bpe, "WordEncoder", CountingEncoder)
    passage = generate_text(0, 20_000)
    tokens = bpe.encode(
        documents(spark, [(i, generate_text(i, i) + passage) for i in range(20)]), path
    )
    tokens.collect()
    assert len(passage) < encoded_bytes.value < 3 * len(passage)
    assert "CartesianProduct" not in get_physical_plan(tokens)


def test_decode_matches_tokenizer_on_invalid_and_unknown_ids(spark, path, tokenizer):
    id_lists = [[], [127], [50256, 47249, 64], [64, 60000, 65], list(range(300))]
    rows = [*enumerate(id_lists), (8, None), (9, [None, 64, -1])]
    decoded = bpe.decode(create_df(spark, rows, "doc_id long, ids array<int>"), path)
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ] + ["", "a"]
    assert [text for _, text in collect_sorted(decoded, "doc_id", "text")] == expected


def test_handles_empty_input_and_rejects_non_byte_level_tokenizer(spark, path):
    assert bpe.decode(bpe.encode(documents(spark, []), path), path).collect() == []
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, []), resolve_tokenizer_path(queries.WORD_BPE_FILE))


def test_round_trip_digests(spark, sample_data, tokenizer):
    expected = []
    for row in load_sample_documents(sample_data):
        ids = np.array(whole(tokenizer, row["text"]), "<u4")
        digests = sha256(ids.tobytes()), sha256((row["text"] or "").encode())
        expected.append((row["doc_id"], len(ids), *(d.hexdigest() for d in digests)))
    assert collect_sorted(queries.bpe_round_trip(spark, sample_data)) == expected
