"""Toxicity scoring with FTRL-proximal logistic regression (McMahan et al., 2013) over hashed word features.

Each coordinate has its own learning rate, and L1 regularisation leaves most weights at exactly zero, so the model
broadcast for scoring is small. Three design choices are specific to this task:

* A feature is selected only if it occurs in at least two toxic training texts, which avoids 64-bit hash collisions.
* A feature's value is its log-count ratio (Wang and Manning, 2012) when present, regardless of term frequency.
* Weights are non-negative, so surrounding an insult with harmless text cannot lower the score.

Shards of the training data are trained in parallel, and their accumulators are averaged after every epoch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftgate.llm.arrays import (
    byte_view,
    token_id_array,
    release_free_memory,
    run_start_mask,
    text_slices,
)
from siftgate.llm.averaging import REPLICA_SCHEMA, average_replicas, to_replica_batch
from siftgate.llm.corpus import column, store, sanitize_text_column
from siftgate.llm.word_features import FeatureIndex, extract_hashed_features
from siftgate.operators.frames import repartition_if_needed

MAX_TRAINING_ROWS = 40_000

_ROWS_PER_SHARD = 4_000
_MIN_TOXIC_TEXTS = 2
_PSEUDO_COUNT = 4
_SLICE_BYTES = 1 << 19
# Count features in larger slices, since each slice adds its own partial counts to the shuffle.
_COUNTED_BYTES = 1 << 21


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The per-coordinate learning rate is `alpha / (beta + sqrt(sum of squared gradients))`."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.0
    epochs: int = 4

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights from the accumulators. The last coordinate is the intercept, which may be negative."""
        weights = (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )
        weights[:-1] = np.maximum(weights[:-1], 0)
        return weights

    def update(
        self, state: np.ndarray, coordinates: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update the accumulators `z` and `n` (the two rows of `state`) in place for one training example."""
        z = state[0][coordinates]
        n = state[1][coordinates]
        weights = self.weights(z, n)
        gradient = (_sigmoid(weights @ values) - label) * values
        updated_n = n + gradient**2
        state[0][coordinates] = (
            z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1][coordinates] = updated_n


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: the sorted hashes of features with non-zero weight and their log-odds contributions."""

    hashes: np.ndarray
    weights: np.ndarray
    intercept: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_training_rows: int = MAX_TRAINING_ROWS,
    learner: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Fit the model on the full text of at most `max_training_rows` labelled documents, sampled by hash.

    Rows with a null label or id are ignored. Rows are deduplicated by id, taking the maximum label and text. With no
    labels, the model classifies nothing as toxic. Other columns are ignored.
    """
    doc_labels = labels.select(
        column(id_col).cast("long").alias("doc_id"),
        column(label_col).cast("int").alias("label"),
    )
    doc_labels = (
        doc_labels.dropna()
        .groupBy("doc_id")
        .agg((F.max("label") > 0).cast("int").alias("label"))
    )
    sample = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training_rows)
    texts = repartition_if_needed(
        docs.select(
            column(id_col).cast("long").alias("doc_id"),
            sanitize_text_column(text_col).alias("text"),
        ),
        "doc_id",
    )
    texts = (
        texts.join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    texts = store(texts, "toxicity-sample")
    num_rows, num_toxic_rows = texts.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    prior = (num_toxic_rows + 0.1) / (num_rows + 1)

    hashes = _select_features(texts)
    if not len(hashes):
        return ToxicityModel(hashes, np.empty(0), float(np.log(prior / (1 - prior))))
    examples = store(_build_examples(texts, hashes), "toxicity-examples")
    values = np.append(_log_count_ratios(examples, len(hashes), prior), 1)
    examples = examples.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id"), F.lit(-(-num_rows // _ROWS_PER_SHARD)))
    )
    state = np.zeros((2, len(values)))
    for epoch in range(learner.epochs):
        state = _train_epoch(examples, learner, state, values, epoch)
    weights = learner.weights(*state) * values
    nonzero_indices = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        hashes[nonzero_indices], weights[nonzero_indices], float(weights[-1])
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_col: str = "text",
    output_col: str = "toxicity",
) -> DataFrame:
    """Add or replace `output_col` with the probability that each row's full text is toxic.

    Null or empty text gets the same score as text with no weighted features.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (model.hashes, model.weights, model.intercept)
    )

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes, weights, intercept = model_bc.value
        index = FeatureIndex(hashes)
        for texts in batches:
            log_odds = np.full(len(texts), intercept)
            for row_slice in text_slices(texts, _SLICE_BYTES):
                rows, features = index.present(texts[row_slice])
                log_odds[row_slice] += np.bincount(
                    rows, weights[features], row_slice.stop - row_slice.start
                )
            yield pa.array(_sigmoid(log_odds))
        release_free_memory()

    return docs.withColumn(output_col, toxicity(sanitize_text_column(text_col)))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _select_features(texts: DataFrame) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch["text"][rows]
            for batch in batches
            for rows in text_slices(batch["text"], _COUNTED_BYTES)
        ):
            for rows, hashes in extract_hashed_features(chunk):
                order = np.argsort(hashes, kind="stable")
                distinct_per_doc = hashes[order][
                    run_start_mask(hashes[order], rows[order])
                ]
                features, counts = np.unique(distinct_per_doc, return_counts=True)
                yield pa.record_batch(
                    {"feature": features.view(np.int64), "texts": counts}
                )
        release_free_memory()

    counts = (
        texts.filter("label = 1")
        .select("text")
        .mapInArrow(count_doc_frequencies, "feature long, texts long")
    )
    selected = (
        counts.groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .filter(F.col("texts") >= _MIN_TOXIC_TEXTS)
    )
    return np.sort(
        store(selected, "toxicity-features")
        .toArrow()["feature"]
        .to_numpy()
        .view(np.uint64)
    )


def _build_examples(texts: DataFrame, hashes: np.ndarray) -> DataFrame:
    """Convert each text to its feature indices, packed as binary so that Spark transfers them as a single value."""
    hashes_bc = texts.sparkSession.sparkContext.broadcast(hashes)

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = FeatureIndex(hashes_bc.value)
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in text_slices(batch["text"], _SLICE_BYTES)
        ):
            rows, features = index.present(chunk["text"])
            offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
            yield chunk.drop_columns("text").append_column(
                "features", token_id_array(features, offsets, packed=True)
            )

    return texts.mapInArrow(vectorize, "doc_id long, label int, features binary")


def _log_count_ratios(
    examples: DataFrame, num_features: int, prior: float
) -> np.ndarray:
    """Compute each feature's toxic-to-clean log-count ratio, floored at 0 and scaled so a 20x ratio gives about 1."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros((2, num_features), np.int64)
        for batch in batches:
            for label in (0, 1):
                packed_features = batch["features"].filter(
                    batch["label"].to_numpy() == label
                )
                np.add.at(
                    doc_counts[label], byte_view(packed_features)[0].view("<i4"), 1
                )
        seen = np.flatnonzero(doc_counts.any(axis=0))
        yield pa.record_batch(
            {
                "feature": seen,
                "clean": doc_counts[0][seen],
                "toxic": doc_counts[1][seen],
            }
        )
        release_free_memory()

    counts = examples.mapInArrow(
        count_doc_frequencies, "feature long, clean long, toxic long"
    ).groupBy("feature")
    counts = store(
        counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")),
        "feature-counts",
    ).toArrow()
    toxic = counts["toxic"].to_numpy() / prior
    clean = counts["clean"].to_numpy() / (1 - prior)
    ratios = np.zeros(num_features)
    ratios[counts["feature"].to_numpy()] = (
        np.log((toxic + _PSEUDO_COUNT) / (clean + _PSEUDO_COUNT)) / 3
    )
    return np.maximum(ratios, 0)


def _train_epoch(
    examples: DataFrame,
    learner: FtrlConfig,
    state: np.ndarray,
    values: np.ndarray,
    epoch: int,
) -> np.ndarray:
    params_bc = examples.sparkSession.sparkContext.broadcast((state, values))

    def train_shard(shard: pa.Table) -> pa.Table:
        state = params_bc.value[0].astype(np.float64)
        values = params_bc.value[1]
        shard = shard.sort_by("doc_id").take(
            np.random.default_rng(epoch).permutation(len(shard))
        )
        for features, label in zip(shard["features"], shard["label"].to_pylist()):
            coordinates = np.append(
                np.frombuffer(features.as_py(), "<i4"), len(values) - 1
            )
            coordinates = coordinates[values[coordinates] > 0]
            learner.update(state, coordinates, values[coordinates], label)
        return pa.Table.from_batches(
            [to_replica_batch(shard["shard"][0].as_py(), len(shard), state.ravel())]
        )

    state = average_replicas(
        examples.groupBy("shard").applyInArrow(train_shard, REPLICA_SCHEMA)
    )
    params_bc.unpersist()
    return state.reshape(2, -1)
