import os
import tracemalloc
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siftgate.llm.bpe import bpe_decode, bpe_encode, concatenate, split_into_leaves
from siftgate.llm.corpus import read_table
from siftgate.llm.queries import bpe_round_trip
from siftgate.llm.vocabulary import Vocabulary, load_tokenizer
from tests.llm.texts import documents, prose, sorted_tuples, with_edge_case_rows

PIECES = [*"a1 \n'sé漢🙂.,Z\xa0\u2003\t", "'ll", "<|endoftext|>", "the", "  "]
RUNS = st.lists(
    st.tuples(st.sampled_from(PIECES), st.sampled_from([1, 1, 1, 2, 3, 150, 700])),
    max_size=40,
)
TEXTS = RUNS.map(lambda runs: "".join(piece * repeats for piece, repeats in runs))


@pytest.fixture(scope="module")
def vocabulary(tokenizer):
    return Vocabulary(tokenizer)


@settings(deadline=None, max_examples=150)
@given(texts=st.lists(TEXTS | st.text(), max_size=4))
def test_cached_encoding_matches_reference_tokenizer(vocabulary, tokenizer, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
        tokenizer.encode(text).ids for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(text=TEXTS, share=st.floats(0, 1))
def test_concatenate_matches_full_encoding_at_any_split_point(
    vocabulary, tokenizer, text, share
):
    split_index = int(len(text) * share)
    left, right = (
        np.array(tokenizer.encode(chunk).ids, np.int32)
        for chunk in (text[:split_index], text[split_index:])
    )
    assert concatenate(vocabulary, left, right).tolist() == tokenizer.encode(text).ids


def test_word_cache_memory_is_bounded(tokenizer):
    tracemalloc.start()
    try:
        vocabulary = Vocabulary(tokenizer)
        for start in range(0, 800_000, 20_000):
            vocabulary.encode(
                pa.array([" ".join(map(str, range(start, start + 20_000)))])
            )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 50 << 20


def test_cache_collisions_and_evictions_do_not_affect_encoding(tokenizer, monkeypatch):
    monkeypatch.setattr("siftgate.llm.vocabulary._HASH_PLACES", 7)
    monkeypatch.setattr("siftgate.llm.vocabulary._REMEMBERED_BYTES", 5_000)
    vocabulary = Vocabulary(tokenizer)
    for text in (prose(seed // 3, 60) for seed in range(30)):
        assert (
            vocabulary.encode_bytes(text.encode()).tolist()
            == tokenizer.encode(text).ids
        )


def test_split_into_leaves_builds_full_tree_within_leaf_size_limit():
    assert split_into_leaves("abcdefghi", 3) == ["abc", "de", "fg", "hi"]
    assert split_into_leaves("", 3) == [""]


def test_round_trip_matches_reference_tokenizer(spark, tokenizer):
    unbroken_texts = [
        prose(1, 9_000).replace(" ", ""),
        "a" * 30_001,
        " " * 5_000 + "x",
        "<|endoftext|>" * 400,
        "漢🙂" * 900,
    ]
    rows = with_edge_case_rows([prose(0, 20_000), *unbroken_texts])
    result_df = bpe_decode(bpe_encode(documents(spark, rows), leaf_chars=700))
    expected = [
        (doc_id, tokenizer.encode(text or "").ids, text or "") for doc_id, text in rows
    ]
    assert sorted_tuples(result_df.collect()) == sorted_tuples(expected)


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, tokenizer):
    truncated_ids = tokenizer.encode("a🙂").ids[:-1]
    rows = [(0, truncated_ids), (1, [64, 99_999, None, 50_256]), (2, None)]
    decoded = (
        bpe_decode(spark.createDataFrame(rows, "n int, ids array<int>"))
        .orderBy("n")
        .collect()
    )
    assert [row.text for row in decoded] == [
        tokenizer.decode(truncated_ids),
        "a<|endoftext|>",
        "",
    ]


def test_empty_input_returns_no_rows(spark):
    assert bpe_decode(bpe_encode(documents(spark, []))).collect() == []


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_sample_digests_match_reference_tokenizer(spark, tokenizer, sample_dir):
    def build_expected_row(doc):
        ids = np.array(tokenizer.encode(doc.text).ids, "<u4")
        return (
            doc.doc_id,
            len(ids),
            sha256(ids).hexdigest(),
            sha256(doc.text.encode()).hexdigest(),
        )

    expected = map(
        build_expected_row, read_table(spark, sample_dir, "documents").collect()
    )
    assert sorted_tuples(bpe_round_trip(spark, sample_dir).collect()) == sorted_tuples(
        expected
    )
