import random
import re

import numpy as np
import pytest

from siftgate.llm.corpus import read_table
from siftgate.llm.decontamination import find_contamination
from siftgate.llm.queries import benchmark_contamination
from tests.llm.texts import documents, prose, sorted_tuples, with_edge_case_rows

ITEM_SCHEMA = "item_id long, text string"


def normalize_text(text):
    return re.sub(r"[\W_]+", " ", (text or "").lower())


def min_edit_distance(passage, text):
    chars = np.array([*text], "U1")
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        costs = np.append(
            costs[0] + 1, np.minimum(costs[:-1] + (chars != char), costs[1:] + 1)
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return int(costs.min())


def closest_passage(item, text, passage_chars, error_rate):
    """Align every item substring against the full text; return the best qualifying (edit distance, offset) or None."""
    chars = np.array([*text], "U1")
    positions = np.arange(len(text) + 1)
    costs = np.zeros((len(item), len(text) + 1), int)
    candidates = []
    for length in range(1, len(item) + 1):
        last_chars = np.array([*item[length - 1 :]], "U1")[:, None]
        costs = costs[: len(last_chars)]
        costs = np.hstack(
            [
                costs[:, :1] + 1,
                np.minimum(costs[:, :-1] + (chars != last_chars), costs[:, 1:] + 1),
            ]
        )
        costs = np.minimum.accumulate(costs - positions, axis=1) + positions
        if (
            length >= min(passage_chars, len(item))
            and costs.min() <= error_rate * length + 1e-9
        ):
            candidates.append((int(costs.min()), int(costs.min(axis=1).argmin())))
    return min(candidates, default=None)


def matches(spark, rows, items, **options):
    results = find_contamination(
        documents(spark, rows), documents(spark, items, ITEM_SCHEMA), **options
    ).collect()
    return sorted_tuples((row.doc_id, list(map(tuple, row.matches))) for row in results)


@pytest.mark.parametrize("error_rate, block_chars", [(0.1, 10_000), (0.25, 200)])
def test_candidate_filter_preserves_all_full_alignment_matches(
    spark, error_rate, block_chars
):
    rng = random.Random(1)
    items = [
        prose(seed, 30)[:length].strip()
        for seed, length in enumerate([27, 40, 61, 90, 120])
    ] + ["ab" * 30]

    def add_noise(item):
        # Inject deliberate typos to create synthetic near duplicates.
        chars = list(item)
        for _ in range(rng.randrange(int(1.6 * error_rate * len(item)) + 1)):
            index = rng.randrange(len(chars))
            chars[index : index + 1] = rng.choice([[], ["x"], ["y", chars[index]]])
        prefix, suffix = (prose(rng.random(), rng.randrange(3)) for _ in range(2))
        return prefix + "".join(chars) + suffix

    rows = with_edge_case_rows(
        [
            *(add_noise(rng.choice(items)) for _ in range(250)),
            items[4][:60],
            items[4][60:],
        ]
    )
    expected = []
    for doc_id, text in rows:
        candidates = [
            (item_id, 0, min_edit_distance(item, normalize_text(text)))
            for item_id, item in enumerate(items)
        ]
        expected.append(
            (
                doc_id,
                [
                    match
                    for match in candidates
                    if match[2] <= int(error_rate * len(items[match[0]]))
                ],
            )
        )
    options = {"error_rate": error_rate, "block_chars": block_chars}
    assert matches(
        spark, rows, enumerate(items), passage_chars=120, **options
    ) == sorted_tuples(expected)
    assert 100 < sum(bool(hits) for _, hits in expected) < 240

    # With the default passage length, substrings of these items also match.
    expected = [
        (
            doc_id,
            [
                closest_passage(item, normalize_text(text), 50, error_rate)
                for item in items
            ],
        )
        for doc_id, text in rows
    ]
    best_matches = [
        (
            doc_id,
            [
                min(
                    (
                        (edits, offset)
                        for hit_id, offset, edits in hits
                        if hit_id == item_id
                    ),
                    default=None,
                )
                for item_id in range(len(items))
            ],
        )
        for doc_id, hits in matches(spark, rows, enumerate(items), **options)
    ]
    assert sorted_tuples(best_matches) == sorted_tuples(expected)


def test_matching_ignores_position_case_and_punctuation(spark):
    item = prose(7, 60)[:300]
    short_item = "Où est passé le très vieux château?"
    items = [(1, item), (1, item), (None, short_item), (2, None), (3, "ka")]
    filler = prose(8, 120_000)
    rows = [
        (0, filler + item[55:185]),
        (1, "OÙ EST -- PASSÉ LE\nTRÈS VIEUX CHÂTEAU"),
        (2, filler),
    ]
    assert matches(spark, rows, items) == [
        (0, [(1, 55, 0)]),
        (1, [(None, 0, 0)]),
        (2, []),
    ]


def test_detects_excerpt_at_every_offset(spark):
    item = prose(9, 70)
    rows = [
        (offset, f"999{item[offset : offset + 120]}999")
        for offset in range(len(item) - 119)
    ]
    assert matches(spark, rows, [(1, item)], passage_chars=120) == sorted_tuples(
        (offset, [(1, offset, 0)]) for offset, _ in rows
    )


@pytest.mark.parametrize(
    "passage_chars, error_rate", [(120, 0.1), (50, 0.1), (40, 0.25), (50, 0)]
)
def test_fuzzy_matches_agree_with_brute_force_at_every_offset(
    spark, passage_chars, error_rate
):
    rng = random.Random(2)
    item = prose(10, 32)
    rows = []
    for start in range(len(item) - passage_chars + 1):
        # Generate synthetic excerpts with deliberate typos.
        chars = list(item[start : start + passage_chars + rng.randrange(-10, 30)])
        for _ in range(rng.randrange(int(2 * error_rate * len(chars)) + 2)):
            index = rng.randrange(len(chars))
            chars[index : index + 1] = rng.choice([[], ["x"], ["y", chars[index]]])
        rows.append(
            (
                start,
                prose(start + 20, start % 3)
                + "".join(chars)
                + prose(start + 900, start % 2),
            )
        )
    expected = {
        doc_id: closest_passage(item, normalize_text(text), passage_chars, error_rate)
        for doc_id, text in rows
    }
    actual = matches(
        spark, rows, [(1, item)], passage_chars=passage_chars, error_rate=error_rate
    )
    assert {
        doc_id: min(((edits, offset) for _, offset, edits in hits), default=None)
        for doc_id, hits in actual
    } == expected
    assert 20 < sum(map(bool, expected.values())) < len(rows) - 20


def test_flags_twelve_word_overlap_but_not_short_phrase(spark):
    words = prose(12, 24).split()
    rows = [
        (count, f"{prose(13, 30)} {' '.join(words[6 : 6 + count])} {prose(14, 30)}")
        for count in (0, 4, 12)
    ]
    assert [
        doc_id for doc_id, hits in matches(spark, rows, [(1, " ".join(words))]) if hits
    ] == [12]


def test_reports_disjoint_excerpts_as_separate_matches(spark):
    item = prose(11, 80)
    rows = [(0, f"{item[310:440]}999{item[20:150]}"), (1, item)]
    assert matches(spark, rows, [(1, item)]) == [
        (0, [(1, 20, 0), (1, 310, 0)]),
        (1, [(1, 0, 0)]),
    ]


def test_empty_tables(spark):
    assert matches(spark, [(0, "text")], []) == [(0, [])]
    assert matches(spark, [], [(0, prose(0, 20))]) == []


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    benchmark = read_table(spark, sample_dir, "benchmark").collect()
    items = [(item.item_id, normalize_text(item.text).strip()) for item in benchmark]
    docs = [
        (doc.doc_id, normalize_text(doc.text))
        for doc in read_table(spark, sample_dir, "documents").collect()
    ]
    expected = {
        doc_id: [item_id for item_id, item in items if item in text]
        for doc_id, text in docs
    }
    assert (
        dict(
            benchmark_contamination(spark, sample_dir)
            .select("doc_id", "item_ids")
            .collect()
        )
        == expected
    )
    assert any(expected.values())
