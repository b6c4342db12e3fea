"""Corpus preprocessing pipeline: toxicity filtering, line and document deduplication, decontamination, tokenization.

Each stage takes the session, the previous stage's output, and the directory containing the other tables.
All but the last preserve their input columns. Null text is treated as empty, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftgate.llm.bpe import bpe_encode
from siftgate.llm.corpus import (
    WORD,
    prefer_small_batches,
    read_table,
    store,
    temp_column_name,
)
from siftgate.llm.decontamination import find_contamination
from siftgate.llm.line_dedup import dedup_lines
from siftgate.llm.queries import TOXICITY_CUTOFF, toxicity_model
from siftgate.llm.simhash import drop_near_duplicates
from siftgate.llm.toxicity import score_toxicity
from siftgate.operators.frames import repartition_if_needed


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a model trained on the labelled data in `sf_dir` excluding the held-out fold."""
    prefer_small_batches(spark)
    score_col = temp_column_name("toxicity")
    scored_df = score_toxicity(
        repartition_if_needed(docs, "doc_id"),
        toxicity_model(spark, sf_dir),
        output_col=score_col,
    )
    return scored_df.filter(F.col(score_col) < TOXICITY_CUTOFF).drop(score_col)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and recompute `n_chars`. Drop documents that lose all their words."""
    removed_col = temp_column_name("removed")
    deduped_df = dedup_lines(docs, removed_col=removed_col).filter(
        (F.col(removed_col) == 0) | F.col("text").rlike(WORD)
    )
    if "n_chars" in docs.columns:
        deduped_df = deduped_df.withColumn(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return deduped_df.drop(removed_col)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    matches_col = temp_column_name("matches")
    annotated_df = find_contamination(
        repartition_if_needed(docs, "doc_id"),
        read_table(spark, sf_dir, "benchmark"),
        output_col=matches_col,
    )
    return annotated_df.filter(F.array_size(matches_col) == 0).drop(matches_col)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document, returning its `doc_id`, token `ids` and `n_tokens`."""
    return bpe_encode(docs).withColumn("n_tokens", F.array_size("ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each result in the shared directory as the next stage's input."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
