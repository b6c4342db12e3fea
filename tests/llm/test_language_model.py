import math
import re
from collections import Counter

import numpy as np
import pytest

from siftgate.llm.corpus import WORD
from siftgate.llm.gru import Gru, NetworkShape, pack_documents_into_lanes, windows
from siftgate.llm.language_model import END, score_texts, train_language_model
from siftgate.llm.queries import language_model_scores
from tests.llm.texts import documents, prose, with_edge_case_rows, word

SMALL_SHAPE = NetworkShape(classes=3, width=4, hidden=5)


def tokens(text):
    return [
        *re.findall(WORD, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")),
        END,
    ]


def network():
    gru = Gru.initial(SMALL_SHAPE, np.arange(1.0, 13), np.float64)
    gru.parameters += np.random.default_rng(1).normal(0, 0.4, len(gru.parameters))
    return gru


def log_likelihoods(gru, sequences, lanes, steps):
    token_ids = np.concatenate(sequences)
    offsets = np.cumsum([0, *map(len, sequences)])
    log_probs = np.zeros(len(token_ids))
    state = np.zeros((SMALL_SHAPE.hidden, lanes))
    for window in windows(
        token_ids, offsets, pack_documents_into_lanes(offsets, lanes), steps
    ):
        positions, values, state = gru.log_likelihoods(window, state)
        log_probs[positions] = values
    return np.split(log_probs, offsets[1:-1])


def test_gradient_matches_finite_differences():
    gru = network()
    sequences = [[3, 7, 7, 11, 0], [5, 0], [9, 0]]
    offsets = np.array([0, 5, 7, 9])
    (window,) = windows(
        np.concatenate(sequences), offsets, pack_documents_into_lanes(offsets, 2), 8
    )

    def compute_loss(delta):
        return -np.concatenate(
            log_likelihoods(Gru(SMALL_SHAPE, gru.parameters + delta), sequences, 2, 8)
        ).sum()

    expected = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(gru.parameters))
    ]
    assert gru.gradient(window, np.zeros((SMALL_SHAPE.hidden, 2)))[0] == pytest.approx(
        expected, abs=1e-6
    )


def test_hidden_state_persists_across_windows_and_resets_between_documents():
    rng = np.random.default_rng(2)
    sequences = [[*rng.integers(1, 12, length), 0] for length in (0, 40, 3, 17, 17)]
    for sequence, log_probs in zip(
        sequences, log_likelihoods(network(), sequences, lanes=2, steps=3)
    ):
        assert log_probs == pytest.approx(
            log_likelihoods(network(), [sequence], lanes=1, steps=99)[0]
        )


def test_next_token_probabilities_sum_to_one():
    continuations = log_likelihoods(
        network(), [[4, 9, token_id, 0] for token_id in range(12)], lanes=4, steps=2
    )
    assert sum(math.exp(log_probs[2]) for log_probs in continuations) == pytest.approx(
        1
    )


def test_token_counts_are_exact_for_broadcast_and_join_lookups(spark):
    rows = with_edge_case_rows(
        [*(prose(seed, 50, 400) for seed in range(30)), prose(30, 20_000, 900)]
    )
    train_rows = rows[::2]
    model = train_language_model(
        documents(spark, train_rows), shape=SMALL_SHAPE, broadcast_words=40
    )
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))

    def build_expected_row(doc_id, text):
        base_score = sum(
            math.log10((counts[t] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
            for t in tokens(text)
        )
        return (
            doc_id,
            len(tokens(text)),
            sum(token in counts for token in tokens(text)),
            round(base_score, 5),
        )

    scores = score_texts(documents(spark, rows), model).collect()
    assert Counter((*row[:3], round(row.base_score, 5)) for row in scores) == Counter(
        build_expected_row(*row) for row in rows
    )
    assert all(-math.inf < row.score < 0 for row in scores)


def test_model_learns_word_order(spark):
    def make_cyclic_text(start, step):
        return " ".join(
            word((start + step * position) % 10) for position in range(40 + start % 50)
        )

    model = train_language_model(
        documents(
            spark, [(start, make_cyclic_text(start, 1)) for start in range(1_000)]
        )
    )
    eval_df = documents(
        spark, [(0, make_cyclic_text(0, 1)), (1, make_cyclic_text(0, -1))]
    )
    forward, backward = score_texts(eval_df, model).orderBy("doc_id").collect()
    assert forward.base_score == pytest.approx(backward.base_score)
    assert backward.score < backward.base_score < 4 * forward.score


def test_empty_tables(spark):
    model = train_language_model(documents(spark, []), shape=SMALL_SHAPE)
    (row,) = score_texts(documents(spark, [(0, "two words")]), model).collect()
    assert row[:4] == (0, 3, 0, pytest.approx(0)) and -math.inf < row.score < 0
    assert score_texts(documents(spark, []), model).collect() == []


def test_gru_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out = language_model_scores(spark, sample_dir).filter("held_out").collect()
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out)
