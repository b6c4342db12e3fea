"""Compute document likelihoods with a GRU language model trained on the corpus itself.

Texts are tokenized into ASCII-lowercased words followed by one end token, and every training token is counted.
The most frequent tokens each get a dedicated network symbol. The rest are hashed by suffix into shared symbols, whose
probability is split among their words by count. Every word therefore gets a probability, regardless of vocabulary size.

Training runs for one epoch, split into rounds. In each round, every task starts from the same parameters and trains
on its partition of that round's texts, and the resulting replicas are averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftgate.llm.arrays import (
    byte_view,
    list_array,
    lengths_to_offsets,
    mix64,
    text_slices,
)
from siftgate.llm.averaging import REPLICA_SCHEMA, average_replicas, to_replica_batch
from siftgate.llm.corpus import column, store, sanitize_text_column
from siftgate.llm.gru import (
    Adam,
    Gru,
    NetworkShape,
    pack_documents_into_lanes,
    split_into_lanes,
    windows,
)
from siftgate.operators.frames import hint_sort_merge, repartition_if_needed

# Words never contain whitespace, so they cannot collide with the end token.
END = "\n"
SMOOTHING = 0.5
BROADCAST_WORDS = 1 << 18

_SCORING_LANES = 512
_SCORING_WINDOW = 4_096
_SLICE_BYTES = 1 << 23


@dataclass(frozen=True)
class TrainingConfig:
    """Per-round learning rates, the truncated backpropagation length, and the maximum number of lanes per window."""

    rates: tuple[float, ...] = (0.03, 0.02, 0.01, 0.005)
    steps: int = 16
    lanes: int = 256


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its training token counts, with columns `word`, `count` and `ending` (the suffix hash)."""

    shape: NetworkShape
    parameters: np.ndarray
    counts: DataFrame
    common_words: pa.Table
    symbol_mass: np.ndarray
    tokens: int
    distinct_tokens: int


def train_language_model(
    docs_df: DataFrame,
    *,
    text_col: str = "text",
    shape: NetworkShape = NetworkShape(),
    training: TrainingConfig = TrainingConfig(),
    broadcast_words: int = BROADCAST_WORDS,
) -> LanguageModel:
    """Train a language model on all rows, including duplicates.

    Null texts are treated as empty, and an empty input yields a uniform model. Counts for the `broadcast_words` most
    frequent words are broadcast with the network; the rest are looked up with a join.
    """
    text = sanitize_text_column(text_col)
    texts_df = repartition_if_needed(
        docs_df.select(text.alias("text"), F.xxhash64(text).alias("lot")), "lot"
    )
    counts_df = texts_df.select("text").mapInArrow(
        _count_tokens, "word string, ending int, count long"
    )
    counts_df = store(
        counts_df.groupBy("word", "ending").agg(F.sum("count").alias("count")),
        "token-counts",
    )
    top_words = _get_top_words(counts_df, max(broadcast_words, shape.symbols))

    shared_symbol = (F.col("ending") % _shared_symbol_count(shape)).alias("symbol")
    totals = (
        counts_df.groupBy(shared_symbol)
        .agg(F.sum("count").alias("tokens"), F.count("*").alias("words"))
        .collect()
    )
    num_tokens = sum(row.tokens for row in totals)
    vocab_size = sum(row.words for row in totals)
    # Each shared symbol reserves smoothing mass for one out-of-vocabulary word.
    shared_mass = np.full(_shared_symbol_count(shape), SMOOTHING)
    for row in totals:
        shared_mass[row.symbol] += row.tokens + SMOOTHING * row.words
    dedicated_words = top_words[: shape.symbols - len(shared_mass)]
    dedicated_mass = dedicated_words["count"].to_numpy() + SMOOTHING
    np.subtract.at(
        shared_mass,
        dedicated_words["ending"].to_numpy() % len(shared_mass),
        dedicated_mass,
    )
    symbol_mass = np.concatenate(
        [
            dedicated_mass,
            np.zeros(shape.symbols - len(shared_mass) - len(dedicated_words)),
            shared_mass,
        ]
    )

    parameters = Gru.initial(shape, symbol_mass).parameters
    vocab_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        dedicated_words["word"].combine_chunks()
    )
    # Double the data each round, so replicas are averaged most often early on, when the parameters change fastest.
    num_rounds = len(training.rates)
    bucket = F.pmod(F.shiftright("lot", 32), F.lit(2**num_rounds - 1)) + 1
    for learning_rate, (low, high) in zip(
        training.rates, pairwise(2**i for i in range(num_rounds + 1))
    ):
        round_df = texts_df.filter(bucket.between(low, high - 1)).select("text")
        parameters = _train_round(
            round_df, vocab_broadcast, shape, parameters, training, learning_rate
        )
    return LanguageModel(
        shape, parameters, counts_df, top_words, symbol_mass, num_tokens, vocab_size
    )


def score_texts(
    docs_df: DataFrame,
    model: LanguageModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and two log10 probabilities for each row.

    `score` comes from the network and `base_score` from the smoothed unigram counts. A null or empty text consists of
    just the end token. Rows with null or duplicate ids are scored normally, and other columns are ignored.
    """
    shape = model.shape
    model_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        (model.parameters, model.common_words, model.symbol_mass)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parameters, top_words, symbol_mass = model_broadcast.value
        for batch in batches:
            for row_slice in text_slices(batch["text"], _SLICE_BYTES):
                yield _score_slice(
                    batch[row_slice], Gru(shape, parameters), top_words, symbol_mass
                )

    texts_df = repartition_if_needed(
        docs_df.select(
            column(id_col).cast("long").alias("doc_id"),
            sanitize_text_column(text_col).alias("text"),
        ),
        "doc_id",
    )
    schema = "doc_id long, n_tokens long, log_network double, log_common double, rare array<string>"
    scores_df = store(
        texts_df.mapInArrow(score_partition, schema).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "partial-scores",
    )

    rare_df = scores_df.select("row", F.explode("rare").alias("word")).join(
        hint_sort_merge(model.counts), "word"
    )
    log_seen = F.sum(F.log10(F.col("count") + SMOOTHING))
    rare_df = rare_df.groupBy("row").agg(
        F.count("*").alias("seen"), log_seen.alias("log_seen")
    )
    scores_df = scores_df.withColumn("rare", F.array_size("rare")).join(
        hint_sort_merge(rare_df), "row", "left"
    )
    num_unseen = F.col("rare") - F.coalesce("seen", F.lit(0))
    log_counts = (
        F.col("log_common")
        + F.coalesce("log_seen", F.lit(0.0))
        + num_unseen * F.log10(F.lit(SMOOTHING))
    )
    base_mass = model.tokens + SMOOTHING * (model.distinct_tokens + 1)
    return scores_df.select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - num_unseen).alias("n_known"),
        (log_counts - F.col("n_tokens") * F.log10(F.lit(base_mass))).alias(
            "base_score"
        ),
        (log_counts + F.col("log_network")).alias("score"),
    )


def _shared_symbol_count(shape: NetworkShape) -> int:
    return shape.symbols // 2


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, the dictionary-encoded token sequence, and the offsets that delimit the texts."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()]
    words = (words if is_word.all() else words.filter(is_word)).dictionary_encode()
    codes = np.insert(words.indices.to_numpy(), offsets[1:], len(words.dictionary))
    return (
        pa.concat_arrays([words.dictionary, pa.array([END], texts.type)]),
        codes,
        offsets + np.arange(len(offsets)),
    )


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    """Hash the last two bytes of each word, which are a signal for language, inflection and punctuation."""
    data, offsets = byte_view(words)
    last_byte = data[offsets[1:] - 1]
    prev_byte = data[np.maximum(offsets[1:] - 2, offsets[:-1])]
    return (mix64(prev_byte.astype(np.uint64) << 8 | last_byte) >> 48).astype(np.int32)


def _words_to_symbols(
    words: pa.Array, ranks: np.ndarray, shape: NetworkShape
) -> np.ndarray:
    num_dedicated = shape.symbols - _shared_symbol_count(shape)
    return np.where(
        (ranks >= 0) & (ranks < num_dedicated),
        ranks,
        num_dedicated + _hash_suffixes(words) % _shared_symbol_count(shape),
    )


def _lookup_ranks(words: pa.Array, ranked_words: pa.Array) -> np.ndarray:
    return pc.index_in(words, ranked_words).fill_null(-1).to_numpy()


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"], _SLICE_BYTES):
            words, codes, _ = _tokenize(batch["text"][row_slice])
            yield pa.record_batch(
                {
                    "word": words,
                    "ending": _hash_suffixes(words),
                    "count": np.bincount(codes),
                }
            )


def _get_top_words(counts_df: DataFrame, limit: int) -> pa.Table:
    """Return the `limit` most frequent words, prefiltering with a count histogram so that few rows are sorted."""
    min_bucket, num_words = 0, 0
    for row in (
        counts_df.groupBy(F.floor(4 * F.log2("count")).alias("grade"))
        .count()
        .orderBy(F.desc("grade"))
        .collect()
    ):
        if num_words < limit:
            min_bucket = row.grade
            num_words = num_words + row["count"]
    candidates_df = counts_df.filter(F.floor(4 * F.log2("count")) >= min_bucket)
    return (
        candidates_df.orderBy(F.desc("count"), "word")
        .limit(limit)
        .toArrow()
        .combine_chunks()
    )


def _train_round(
    texts_df: DataFrame,
    vocab_broadcast: Broadcast,
    shape: NetworkShape,
    parameters: np.ndarray,
    training: TrainingConfig,
    learning_rate: float,
) -> np.ndarray:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Gru(shape, parameters.copy())
        num_tokens = 0
        optimiser = Adam(network.parameters, learning_rate)
        for texts in (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"], _SLICE_BYTES)
        ):
            distinct_words, codes, offsets = _tokenize(texts)
            symbols = _words_to_symbols(
                distinct_words,
                _lookup_ranks(distinct_words, vocab_broadcast.value),
                shape,
            )[codes]
            # Use fewer lanes for small inputs so that they still produce many gradient updates.
            num_lanes = int(
                np.clip(len(symbols) // (64 * training.steps), 8, training.lanes)
            )
            state = np.zeros((shape.hidden, num_lanes), np.float32)
            for window in windows(
                symbols, offsets, split_into_lanes(offsets, num_lanes), training.steps
            ):
                gradient, state = network.gradient(window, state)
                optimiser.step(gradient)
            num_tokens += len(symbols)
        if num_tokens:
            yield to_replica_batch(
                TaskContext.get().partitionId(), num_tokens, network.parameters
            )

    averaged = average_replicas(texts_df.mapInArrow(train_partition, REPLICA_SCHEMA))
    return parameters if averaged is None else averaged


def _score_slice(
    batch: pa.RecordBatch, network: Gru, top_words: pa.Table, symbol_mass: np.ndarray
) -> pa.RecordBatch:
    """Compute partial scores for each text. Counts for its rare words are joined in later."""
    distinct_words, codes, offsets = _tokenize(batch["text"])
    ranks = _lookup_ranks(distinct_words, top_words["word"].combine_chunks())
    symbols = _words_to_symbols(distinct_words, ranks, network.shape)[codes]

    log_network = -np.log(symbol_mass[symbols])
    state = np.zeros((network.shape.hidden, _SCORING_LANES), np.float32)
    for window in windows(
        symbols,
        offsets,
        pack_documents_into_lanes(offsets, _SCORING_LANES),
        1,
        _SCORING_WINDOW,
    ):
        positions, log_probs, state = network.log_likelihoods(window, state)
        log_network[positions] += log_probs

    log_counts = np.append(np.log10(top_words["count"].to_numpy() + SMOOTHING), 0)[
        ranks
    ]
    rare_positions = np.flatnonzero((ranks < 0)[codes])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "log_network": np.add.reduceat(log_network, offsets[:-1]) / np.log(10),
            "log_common": np.add.reduceat(log_counts[codes], offsets[:-1]),
            "rare": list_array(
                distinct_words.take(codes[rare_positions]),
                np.searchsorted(rare_positions, offsets),
            ),
        }
    )
