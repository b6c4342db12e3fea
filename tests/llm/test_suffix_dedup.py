import random
import re

import numpy as np
import pyarrow as pa
import pytest

from siftgate.llm.fragments import Fragmenter
from siftgate.llm.suffix_dedup import (
    BATCH_SUFFIXES,
    _iter_shard_repeated_spans,
    remove_repeated_strings,
)
from siftgate.llm.suffix_index import SuffixFamily
from tests.llm.texts import documents, prose, sorted_tuples, with_edge_case_rows


def brute_force(rows, min_length):
    rows, first_doc_ids = [(doc_id, (text or "").encode()) for doc_id, text in rows], {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - min_length + 1):
            first_doc_ids.setdefault(data[start : start + min_length], doc_id)
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + min_length]] < doc_id
            ):
                removal_mask[start : start + min_length] = b"\1" * min_length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, rows, min_length=50, **options):
    result = remove_repeated_strings(
        documents(spark, rows), min_length=min_length, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    ]
    assert sorted_tuples(actual) == sorted_tuples(brute_force(rows, min_length))


def test_levels_merge_at_power_of_two_batch_counts():
    family = SuffixFamily(np.random.default_rng(0).integers(0, 256, 800, np.uint8), 8)
    for batch in range(7):
        assert not family.add(
            np.arange(100 * batch, 100 * batch + 100), np.full(100, batch)
        ).any()
    assert [(level.batches, len(level.positions)) for level in family.levels] == [
        (4, 400),
        (2, 200),
        (1, 100),
    ]
    assert family.add(
        np.array([650, 5, 450, 650, 750]), np.array([6, 7, 7, 7, 7])
    ).tolist() == [0, 1, 1, 1, 0]


@pytest.mark.parametrize(
    "text",
    ["a" * 200_000, "again " * 30_000, prose(0, 30_000)],
    ids=["run", "periodic", "prose"],
)
def test_each_window_is_covered_once_with_bounded_fragment_count(text):
    batch = pa.record_batch({"doc_id": [1], "variant": [0], "text": [text.encode()]})
    (fragments,) = Fragmenter(50).fragments([batch])
    assert np.array_equal(
        np.append(fragments["start"], len(text) - 49),
        np.cumsum([0, *fragments["windows"]]),
    )
    assert len(fragments) < len(text) / 13


def test_level_suffixes_are_sorted_lexicographically():
    text = np.random.default_rng(0).choice(np.array([0, 1, 255], np.uint8), 4_011)
    family = SuffixFamily(text, 12)
    for batch in range(4):
        family.add(
            np.arange(1_000 * batch, 1_000 * batch + 1_000), np.full(1_000, batch)
        )
    suffixes = [text[start : start + 12].tobytes() for start in range(4_000)]
    assert [suffixes[start] for start in family.levels[0].positions] == sorted(
        set(suffixes)
    )


def test_detects_long_duplicate_with_few_indexed_suffixes(monkeypatch):
    indexed, original_add = [], SuffixFamily.add
    monkeypatch.setattr(
        SuffixFamily,
        "add",
        lambda family, *args: indexed.extend(args[0]) or original_add(family, *args),
    )
    text = prose(0, 3_000).encode()
    batch = pa.record_batch(
        {"doc_id": [2, 1], "variant": [0, 0], "text": [b"(" + text + b")", text]}
    )
    (fragments,) = Fragmenter(50).fragments([batch])
    spans = list(_iter_shard_repeated_spans(fragments, 50, BATCH_SUFFIXES))
    assert 0 < len(indexed) < len(text) / 5
    covered = {
        (doc_id, offset)
        for doc_id, _, start, stop in np.concatenate(spans).tolist()
        for offset in range(start, stop)
    }
    assert covered == {(2, offset + 1) for offset in range(len(text))}


@pytest.mark.parametrize("min_length", [8, 256])
def test_distinguishes_zero_bytes_from_padding(spark, min_length):
    passage = prose(0, 60)
    texts = [passage + "\0" * num_zeros for num_zeros in (0, 3, 1, 300, 2)]
    texts += ["\0" * (min_length + delta) for delta in (-1, 0, 9)]
    assert_matches_brute_force(spark, with_edge_case_rows(texts), min_length, passes=1)


@pytest.mark.parametrize("min_length", [50, 13])
def test_repeated_substring_removal_matches_brute_force(spark, min_length):
    rng = random.Random(3)
    source = prose(0, 600) + "é漢\0" * 40 + "a" * 300

    def sample_passage():
        start = rng.randrange(len(source))
        length = rng.choice([12, 13, 49, 50, 51, 200])
        return source[start : start + length] + prose(rng.random(), rng.randrange(3))

    long_text = prose(1, 30_000)
    texts = ["".join(sample_passage() for _ in range(5)) for _ in range(120)]
    rows = with_edge_case_rows(
        [*texts, long_text, long_text[60_000:150_000], prose(2, 30) * 3]
    )
    rng.shuffle(rows)
    assert_matches_brute_force(spark, rows, min_length, batch_suffixes=150)


def test_removes_common_passage_from_all_but_first_document(spark):
    passage = prose(0, 10)
    assert_matches_brute_force(
        spark,
        [
            (doc_id, prose(doc_id, 4) + passage + prose(-doc_id, 4))
            for doc_id in range(6_000)
        ],
        passes=2,
    )


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [], passes=1)
