"""Queries that run each corpus operator with its production settings on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftgate.llm.bpe import bpe_encode
from siftgate.llm.corpus import in_fold, read_table, store
from siftgate.llm.decontamination import find_contamination
from siftgate.llm.html_text import extract_main_text
from siftgate.llm.language_model import score_texts, train_language_model
from siftgate.llm.line_dedup import dedup_lines
from siftgate.llm.quality_rules import apply_cutoffs, calibrate_cutoffs, text_signals
from siftgate.llm.simhash import simhash_components
from siftgate.llm.suffix_dedup import remove_repeated_strings
from siftgate.llm.token_files import read_token_files, write_token_files
from siftgate.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from siftgate.operators.frames import repartition_if_needed
from siftgate.sources.files import scratch_folder

END_OF_DOCUMENT_ID = 2
TOXICITY_CUTOFF = 0.5
TOXICITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    return bpe_encode(
        read_table(spark, data_dir, "documents"), packed=True, decoded=True
    ).selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each HTML page, removing boilerplate."""
    pages = repartition_if_needed(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html"), "page_id"
    )
    return extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding labels in the held-out fold (20%)."""
    labels = read_table(spark, data_dir, "labels").filter(
        ~in_fold("doc_id", TOXICITY_TEST_FOLD)
    )
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, its predicted label and whether it was held out from training."""
    docs = repartition_if_needed(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )
    scored = score_toxicity(docs, toxicity_model(spark, data_dir), output_col="score")
    return store(scored.drop("text"), "toxicity-scores").select(
        "doc_id",
        in_fold("doc_id", TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_CUTOFF).cast("int").alias("predicted"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are near-duplicates of an earlier line in the corpus."""
    deduped = dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped.withColumn("n_chars", F.length("text").cast("long"))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    path = scratch_folder(spark, "token-files").path
    write_token_files(
        read_table(spark, data_dir, "documents"), path, end_id=END_OF_DOCUMENT_ID
    )
    tokenized_docs = read_token_files(spark, path, packed=True)
    return tokenized_docs.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, returning removal counts and a digest of the remainder."""
    return remove_repeated_strings(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS LONG) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items with a matching passage in each document, and the minimum edit distance."""
    docs = repartition_if_needed(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )
    return find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "CAST(size(matches) AS LONG) AS n_passages",
        "array_distinct(matches.item_id) AS item_ids",
        "array_min(matches.edits) AS min_edits",
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    components = simhash_components(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and verdict, using cutoffs calibrated per language on labelled rows."""
    signals = text_signals(read_table(spark, data_dir, "documents"), stratum_col="lang")
    return apply_cutoffs(
        signals, calibrate_cutoffs(signals, read_table(spark, data_dir, "labels"))
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *(
            "severity",
            "cutoff",
            F.array_join("failed_rules", ",").alias("failed_rules"),
        ),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under an RNN and a unigram baseline fitted on the 80% training split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", LANGUAGE_MODEL_TEST_FOLD)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    scores = score_texts(docs, model).withColumn("held_out", held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
