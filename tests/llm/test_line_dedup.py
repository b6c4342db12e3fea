import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from siftgate.llm.corpus import WORD
from siftgate.llm.line_dedup import dedup_lines
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    uses_python_udf,
    sorted_tuples,
    word,
)


def brute_force(texts, threshold):
    seen_word_sets = set()
    for doc_id, text in enumerate(texts):
        retained_lines = []
        for line in (text or "").split("\n"):
            words = frozenset(re.findall(WORD, line))
            if not words or all(
                len(words & other) < threshold * len(words | other)
                for other in seen_word_sets
            ):
                retained_lines.append(line)
            seen_word_sets.add(words)
        yield doc_id, text and "\n".join(retained_lines), (text or "").count(
            "\n"
        ) + 1 - len(retained_lines)


def run_line_dedup(spark, rows, **options):
    docs_df = documents(spark, rows)
    result_df = dedup_lines(docs_df, rarity_bits=9, **options)
    assert result_df.columns == [*docs_df.columns, "n_lines_removed"]
    return sorted_tuples(
        result_df.select("doc_id", "text", "n_lines_removed").collect()
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_similarity_join_matches_brute_force(spark, threshold):
    rng = random.Random(5)
    originals = [
        prose(seed, size, 300).split()
        for seed, size in enumerate([1, 2, 4, 5, 5, 9, 10, 20, 40, 40, 150])
    ]

    def make_variant():
        drop_rate = rng.choice([0, 0.05, 0.1, 0.3])
        words = [token for token in rng.choice(originals) if rng.random() >= drop_rate]
        words += [word(rng.randrange(300)) for _ in range(rng.randrange(3))]
        return rng.choice([" ", " ", "\t", "  "]).join(rng.sample(words, len(words)))

    long_line = prose(99, 20_000, 50_000)
    texts = [
        *("\n".join(make_variant() for _ in range(6)) for _ in range(150)),
        *EDGE_CASE_TEXTS,
        long_line,
        long_line[500:],
    ]
    assert run_line_dedup(
        spark, enumerate(texts), threshold=float(threshold)
    ) == sorted_tuples(brute_force(texts, threshold))


def test_handles_ties_transitive_matches_and_null_or_duplicate_ids(spark):
    rows = [
        (1, "a b c d\n\nx"),
        (1, "a b c d\n\nx"),
        (2, "a b c d e\nX"),
        (3, "b c d e"),
        (4, "a b c"),
        (None, "x\nx"),
    ]
    expected = [(1, "a b c d\n\nx", 0)] * 2 + [
        (2, "X", 1),
        (3, "", 1),
        (4, "a b c", 0),
        (None, "x\nx", 0),
    ]
    assert run_line_dedup(spark, [*rows, (4, "y\nx")]) == sorted_tuples(
        [*expected, (4, "y", 1)]
    )


def test_handles_empty_input_and_uses_no_python_udfs(spark, written):
    assert run_line_dedup(spark, []) == []
    assert written and not uses_python_udf(written)


def test_word_counting_and_ordering_tokenize_corpus_once(spark, written):
    dedup_lines(documents(spark, enumerate(prose(seed, 20) for seed in range(30))))
    tokenizing_dfs = [
        df
        for df in written
        if "split(line#" in df._jdf.queryExecution().optimizedPlan().toString()
    ]
    assert len(tokenizing_dfs) == 1
    tokenizing_dfs[0].collect()
    plan = tokenizing_dfs[0]._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReusedExchange \[[^]]*hashes#", plan)


def test_hash_collisions_do_not_merge_distinct_words(spark):
    by_hash = (
        spark.range(400_000)
        .selectExpr("md5(string(id)) AS word")
        .groupBy(F.hash("word"))
    )
    word_a, word_b = (
        by_hash.agg(F.collect_list("word").alias("words"))
        .filter("size(words) = 2")
        .first()
        .words
    )
    texts = [
        word_a,
        word_b,
        f"{word_a} {word_b} a b",
        f"{word_a} {word_b} a b c",
        f"{word_a} d e f",
        f"{word_b} d e f",
    ]
    assert run_line_dedup(spark, enumerate(texts)) == sorted_tuples(
        brute_force(texts, Fraction(4, 5))
    )
