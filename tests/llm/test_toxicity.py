import string

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from siftgate.llm import word_features
from siftgate.llm.arrays import mix64
from siftgate.llm.corpus import read_table
from siftgate.llm.queries import toxicity_scores
from siftgate.llm.toxicity import FtrlConfig, score_toxicity, train_toxicity
from siftgate.llm.word_features import (
    PAIR_DISTANCES,
    STEM_LENGTHS,
    FeatureIndex,
    extract_hashed_features,
)
from tests.llm.texts import documents, prose, with_edge_case_rows

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    # Synthetic toxic terms: a unigram, and a skip-gram that is toxic only with exactly one word in between.
    def make_text(doc_id):
        filler, gap = prose(doc_id, 30), prose(-doc_id, 1)
        return [
            f"{filler} Grobnak!",
            f"zib {gap} wox {filler}",
            f"zib {filler} wox",
            f"wox {filler} zib",
        ][doc_id % 4]

    docs = documents(
        spark,
        [
            *enumerate(map(make_text, range(600))),
            (0, make_text(0)),
            (600, None),
            (None, "x"),
        ],
    )
    labels = [
        *((doc_id, int(doc_id % 4 < 2)) for doc_id in range(600)),
        (0, 0),
        (600, 0),
        (601, None),
        (None, 1),
    ]
    return train_toxicity(docs, documents(spark, labels, LABEL_SCHEMA))


def reference_features(text):
    words = "".join(
        " " if char in string.punctuation else char for char in text.lower()
    ).split()
    hashes = np.array([xxh64_intdigest(word) for word in words], np.uint64)
    stems = [
        xxh64_intdigest(word[:length])
        for word in words
        for length in STEM_LENGTHS
        if len(word) >= length
    ]
    pairs = [
        mix64(hashes[:-distance] + np.uint64(distance)) ^ hashes[distance:]
        for distance in PAIR_DISTANCES
    ]
    return np.concatenate([hashes, ~np.array(stems, np.uint64), *pairs]).tolist()


def test_hashed_features_match_reference_implementation():
    varied_length_text = " ".join(
        letters[:length]
        for letters in (string.ascii_letters, "é漢🙂x" * 10)
        for length in range(40)
    )
    texts = [
        varied_length_text,
        "",
        "one",
        "?!",
        prose(0, 3_000),
        "Ünïcode,\tand\xa0more.",
    ]
    expected = sorted(
        {
            (row, feature)
            for row, text in enumerate(texts)
            for feature in reference_features(text)
        }
    )
    actual = {
        pair
        for rows, hashes in extract_hashed_features(pa.array(texts))
        for pair in zip(rows.tolist(), hashes.tolist())
    }
    assert sorted(actual) == expected

    # Index the values on both sides of each feature hash to force slot collisions.
    indexed_hashes = {
        feature + delta for _, feature in expected for delta in (-1, feature % 2, 1)
    }
    hashes = np.array(sorted(indexed_hashes), np.uint64)
    rows, feature_ids = FeatureIndex(hashes).present(pa.array(texts))
    assert list(zip(rows.tolist(), hashes[feature_ids].tolist())) == [
        pair for pair in expected if pair[1] in indexed_hashes
    ]


def test_only_long_words_use_scalar_hash_fallback(monkeypatch):
    hashed_words = []
    monkeypatch.setattr(
        word_features,
        "xxh64_intdigest",
        lambda word: hashed_words.append(bytes(word)) or 0,
    )
    list(extract_hashed_features(pa.array([prose(0, 1_000), "x" * 32])))
    assert hashed_words == [b"x" * 32]


def test_ftrl_update_matches_published_formula():
    learner = FtrlConfig(alpha=1, beta=1, l1=0.25)
    state = np.zeros((2, 3))
    learner.update(state, np.arange(3), np.array([2.0, 0.4, 1.0]), label=1)
    assert state == pytest.approx(np.array([[-1, -0.2, -0.5], [1, 0.04, 0.25]]))
    assert learner.weights(*state) == pytest.approx([0.75 / 2, 0, 0.25 / 1.5])


def test_learns_unigrams_and_skip_grams_with_sparse_weights(spark, model):
    long_text = prose(-1, 100_000)
    toxic_texts = ["you GROBNAK", "zib unheard wox", f"{long_text} grobnak"]
    rows = with_edge_case_rows([*toxic_texts, long_text, f"zib {prose(-2, 9)} wox"])
    scored = score_toxicity(documents(spark, rows), model, output_col="score").collect()
    assert len(scored) == len(rows)
    assert all(
        (row.score >= 0.5) == (row.text in toxic_texts) and 0 <= row.score <= 1
        for row in scored
    )
    assert len(model.weights) < 20


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    docs = documents(spark, with_edge_case_rows(["some text"]))
    model = train_toxicity(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert all(row.toxicity < 0.5 for row in score_toxicity(docs, model).collect())
    assert score_toxicity(docs.limit(0), model).collect() == []


def test_held_out_precision_and_recall_meet_thresholds(spark, large_sample_dir):
    scores = toxicity_scores(spark, large_sample_dir).filter("held_out")
    rows = scores.join(
        read_table(spark, large_sample_dir, "labels"), "doc_id"
    ).collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives / sum(row.predicted for row in rows) > 0.95
    assert true_positives / sum(row.toxic for row in rows) > 0.85
