from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from siftgate.errors import StateError
from siftgate.llm.addressable_codes import CHUNK_BITS, Shard
from siftgate.llm.corpus import read_table
from siftgate.llm.queries import token_file_round_trip
from siftgate.llm.token_files import read_token_files, read_tokens_at, write_token_files
from tests.llm.texts import documents, prose, sorted_tuples, with_edge_case_rows


def stored(ids, chunk_bits=CHUNK_BITS):
    return Shard.from_buffer(
        Shard.build(pa.array([7]), np.array([0, len(ids)]), ids, chunk_bits).to_bytes()
    )


@pytest.mark.parametrize("chunk_bits", [CHUNK_BITS, (1, 2, 4, 8, 1, 8, 8)])
@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 20_000])
def test_shard_supports_random_access_and_range_reads(size, chunk_bits):
    rng = np.random.default_rng(size)
    ids = rng.integers(0, 2**32, size) >> rng.integers(0, 33, size)
    shard = stored(ids, chunk_bits)
    positions = rng.permutation(size)
    assert np.array_equal(shard.tokens_at(positions), ids[positions])
    for start, stop in [
        (0, size),
        *np.sort(rng.integers(0, size + 1, (20, 2))).tolist(),
    ]:
        assert np.array_equal(shard.tokens_between(start, stop), ids[start:stop])


def test_only_large_token_ids_use_higher_levels():
    assert [
        level.size for level in stored(np.array([5, 255, 256, 4_095, 4_096])).levels
    ] == [5, 3, 1]
    with pytest.raises(ValueError, match="more than 8 bits"):
        stored(np.array([256]), (8,))


def test_token_files_round_trip_all_rows_in_order(spark, tokenizer, tmp_path):
    rows = with_edge_case_rows(
        [*(prose(seed, 40 * seed) for seed in range(1, 20)), prose(0, 30_000)]
    )
    path = str(tmp_path / "with space")
    manifest = write_token_files(
        documents(spark, rows[::-1]), path, end_id=2, shard_tokens=2_000
    )
    assert manifest.count() > 5

    rows.sort(key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode()))
    ids = [[*tokenizer.encode(text or "").ids, 2] for _, text in rows]
    expected = list(
        zip((doc_id for doc_id, _ in rows), accumulate(map(len, ids), initial=0), ids)
    )
    # An orphan file from a failed task is not in the manifest, so it is never read.
    (tmp_path / "with space" / "shards" / "part-000000-000000-lost.dac").write_bytes(
        b"half written"
    )
    assert (
        list(map(tuple, read_token_files(spark, path).orderBy("start").collect()))
        == expected
    )

    tokens = [token for doc_tokens in ids for token in doc_tokens]
    positions = [0, 0, len(tokens) - 1, *range(3, len(tokens), 97)]
    positions_df = spark.createDataFrame(
        [(position,) for position in [*positions, -1, len(tokens), None]],
        "position long",
    )
    assert dict(read_tokens_at(positions_df, path).collect()) == {
        position: tokens[position] for position in positions
    }
    with pytest.raises(StateError, match="not empty"):
        write_token_files(documents(spark, rows), path, end_id=2)


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert write_token_files(documents(spark, []), str(tmp_path), end_id=2).count() == 0
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_sample_checksums_match_reference_tokenizer(spark, tokenizer, sample_dir):
    docs = read_table(spark, sample_dir, "documents").orderBy("doc_id").collect()
    ids = [np.array([*tokenizer.encode(doc.text).ids, 2], "<u4") for doc in docs]
    expected = zip(
        (doc.doc_id for doc in docs),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(crc32, ids),
    )
    assert sorted_tuples(
        token_file_round_trip(spark, sample_dir).collect()
    ) == sorted_tuples(expected)
