import re
from collections import Counter
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql import functions as F

from siftgate.llm.corpus import WORD, read_table
from siftgate.llm.quality_rules import (
    CANDIDATE_CUTOFFS,
    apply_cutoffs,
    binomial_cdf,
    calibrate_cutoffs,
    text_signals,
)
from siftgate.llm.queries import quality_verdicts
from tests.llm.texts import (
    documents,
    prose,
    uses_python_udf,
    sorted_tuples,
    with_edge_case_rows,
)

LABEL_SCHEMA = "doc_id long, quality int"
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def counts(text):
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = sum(char in "#*$%&|<>" for char in text), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def exact_cdf(k, n):
    return float(Fraction(sum(comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n))


def test_signal_counts_match_python_reference(spark):
    texts = [prose(seed, 20 + 10 * seed, 3 + seed) for seed in range(12)]
    rows = with_edge_case_rows(
        [
            *texts,
            prose(0, 60_000, 60),
            "a #b\n\n \na #b\na #b \n \na #b<|>",
            "x x x x",
            prose(1, 50),
        ]
    )
    actual = (
        text_signals(documents(spark, rows)).select("doc_id", *COUNT_COLUMNS).collect()
    )
    assert sorted_tuples(actual) == sorted_tuples(
        (doc_id, *counts(text or "")) for doc_id, text in rows
    )


def test_binomial_tails_are_exact(spark):
    cases = [(0, 1), (0, 20), (0, 21), (3, 100), (21, 500), (40, 2_000), (380, 8_000)]
    cases_df = spark.createDataFrame([*cases, (5, 100), (0, 0)], "k long, n long")
    actual = [
        row[0]
        for row in cases_df.select(binomial_cdf(F.col("k"), F.col("n"), 0.05)).collect()
    ]
    assert actual == pytest.approx(
        [*(exact_cdf(k, n) for k, n in cases), 1, 1], rel=1e-9, abs=0
    )


def test_selects_best_certified_cutoff_per_stratum(spark):
    sizes, rows = {"large": 2_000, None: 300, "tiny": 30}, []
    for stratum, size in sizes.items():
        # Low-quality texts dominate and overlap with high-quality ones, so only the false rejection bound prevents a lower cutoff.
        rows += [(stratum, 0.3 + 2 * (rank / size) ** 9, 1) for rank in range(size)]
        rows += [(stratum, 0.5 + 3 * rank / (5 * size), 0) for rank in range(5 * size)]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    labeled_df = spark.createDataFrame(
        rows_with_ids, "doc_id long, stratum string, x double, quality int"
    )
    signals_df = labeled_df.withColumns(
        {"n_words": F.lit(60), "base_failed": F.lit(False)}
    )
    cutoffs_df = calibrate_cutoffs(signals_df, labeled_df, rules={"rule": "x"})

    def find_best_cutoff(stratum):
        stratum_rows = [(x, label) for name, x, label in rows if name == stratum]
        false_rejections = {
            cutoff: sum(label and x > cutoff for x, label in stratum_rows)
            for cutoff in CANDIDATE_CUTOFFS
        }
        certified = [
            c
            for c, k in false_rejections.items()
            if k < 200 and exact_cdf(k, sizes[stratum]) <= 0.05 / 3
        ]
        return min(
            certified,
            key=lambda cutoff: (
                sum((x > cutoff) == label for x, label in stratum_rows),
                -cutoff,
            ),
        )

    expected = {"large": find_best_cutoff("large"), None: find_best_cutoff(None)}
    assert dict(cutoffs_df.select("stratum", "cutoff").collect()) == expected
    assert expected["large"] < expected[None]
    results = apply_cutoffs(signals_df, cutoffs_df, rules={"rule": "x"}).collect()
    assert all(row.kept == (row.x <= expected.get(row.stratum, 99)) for row in results)


@pytest.mark.parametrize(
    "rows", [[], with_edge_case_rows([prose(0, 80), prose(1, 80).upper()])]
)
def test_applies_only_base_rules_when_labels_are_insufficient(spark, rows):
    signals_df = text_signals(documents(spark, rows))
    labels_df = documents(spark, [(0, 1), (0, 1), (1, None), (None, 0)], LABEL_SCHEMA)
    results = apply_cutoffs(
        signals_df, calibrate_cutoffs(signals_df, labels_df)
    ).collect()
    assert len(results) == len(rows)
    assert all(row.kept is not row.base_failed for row in results)


def test_keeps_high_quality_and_rejects_low_quality_sample_documents(
    spark, large_sample_dir, written
):
    result_df = quality_verdicts(spark, large_sample_dir).filter("NOT base_failed")
    labeled_df = result_df.join(read_table(spark, large_sample_dir, "labels"), "doc_id")
    pass_rates = dict(
        labeled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.95 and pass_rates[0] < 0.1
    assert not uses_python_udf([*written, result_df])
