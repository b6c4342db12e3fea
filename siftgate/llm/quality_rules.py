"""Heuristic quality filters with statistically calibrated cutoffs, implemented with DataFrame operations only.

Each rule scores one text defect, normalized by a rule-specific scale. A text's severity is its maximum score, so a
single severity cutoff sets the cutoff for every rule and controls their combined false rejection rate.

Calibration follows Learn then Test (Angelopoulos et al., 2021). For each stratum and candidate cutoff, the labelled
holdout gives an exact binomial p-value for the null hypothesis that more than `max_false_rejection` of good texts are
rejected. Fixed-sequence testing starts at the most lenient cutoff and stops at the first failure, with a Bonferroni
correction across strata. With probability `confidence`, all certified cutoffs therefore meet the limit simultaneously.
Each stratum uses the certified cutoff with the fewest holdout errors, breaking ties in favour of the most lenient.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftgate.llm.corpus import WORD, column, store, sanitize_text_column, extract_words
from siftgate.operators.frames import (
    broadcast_if_small,
    hint_sort_merge,
    repartition_if_needed,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_FALSE_REJECTION = 0.05
CONFIDENCE = 0.95
SYMBOL = "[#*$%&|<>]"

# Each rule's metric is normalized by the threshold commonly used to flag a text as low quality.
RULES = {
    "symbols": "n_symbols / n_words / 0.1",
    "repeated_lines": "n_dup_lines / n_lines / 0.3",
    "repeated_words": "n_repeat_words / n_words / 0.3",
    "long_words": "(word_chars / n_words - 6) / 4",
    "short_words": "(4 - word_chars / n_words) / 1",
    "capitals": "n_capitals / word_chars / 0.3",
    "non_letters": "n_non_letters / word_chars / 0.3",
}
CANDIDATE_CUTOFFS = tuple(2 ** (step / 8) for step in range(-16, 49))

_COMMON_CHARS_PATTERN = r"[a-z\x20\x09-\x0D]+"


def text_signals(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str | None = None,
) -> DataFrame:
    """Return `doc_id`, `stratum`, the counts used by the rules, and `base_failed` for each row.

    Words are split on ASCII whitespace. `n_dup_lines` counts non-blank lines that duplicate an earlier line, and
    `n_repeat_words` counts words covered by a trigram that occurs more than once in the text. A text fails the base
    rules if it is too short or too repetitive. Null texts have no words and therefore fail.
    """
    stratum = column(stratum_col) if stratum_col else F.lit(None)
    df = docs.select(
        column(id_col).cast("long"),
        stratum.cast("string"),
        sanitize_text_column(text_col),
    )
    df = repartition_if_needed(
        df.toDF("doc_id", "stratum", "text"), "doc_id"
    ).withColumns(
        {
            "words": extract_words(F.col("text")),
            "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)),
            "unusual": F.regexp_replace("text", _COMMON_CHARS_PATTERN, ""),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("unusual", F.lit(SYMBOL)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.expr(
            "size(array_distinct(flatten(transform(repeats, at -> array(at, at + 1, at + 2)))))"
        ),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("unusual", F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count("unusual", F.lit(r"[^\p{L}\p{M}]")),
    }
    counts = {name: count.cast("long") for name, count in counts.items()}
    signals = (
        _with_repeated_trigrams(df)
        .withColumns(counts)
        .select("doc_id", "stratum", *counts)
    )
    fails_base_rules = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return store(signals, "text-signals").withColumn(
        "base_failed", F.expr(fails_base_rules)
    )


def calibrate_cutoffs(
    signals: DataFrame,
    holdout: DataFrame,
    *,
    id_col: str = "doc_id",
    label_col: str = "quality",
    rules: Mapping[str, str] = RULES,
    max_false_rejection: float = MAX_FALSE_REJECTION,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Return each stratum's calibrated `cutoff`, its `p_value`, and the holdout's `good` and `false_rejections` counts.

    Labels above 0 mark good texts, and the guarantee covers good texts that pass the base rules. Null labels and ids
    are ignored; duplicate ids count once, using their maximum label and severity. Null is treated as its own stratum.
    Strata with too few labels to certify any cutoff are omitted.
    """
    labels = holdout.select(
        column(id_col).cast("long").alias("doc_id"),
        column(label_col).cast("int").alias("label"),
    )
    labels = (
        labels.dropna().groupBy("doc_id").agg((F.max("label") > 0).alias("is_good"))
    )
    eligible = signals.filter("NOT base_failed").groupBy("doc_id", "stratum")
    labelled = eligible.agg(F.max(_severity(rules)).alias("severity")).join(
        hint_sort_merge(labels), "doc_id"
    )
    n_exceeded = F.array_size(
        F.filter(
            F.lit(list(CANDIDATE_CUTOFFS)), lambda cutoff: F.col("severity") > cutoff
        )
    )
    histogram = labelled.groupBy(
        "stratum", "is_good", n_exceeded.alias("rejecting")
    ).count()
    grid = histogram.select(
        "*", F.posexplode(F.lit(list(CANDIDATE_CUTOFFS))).alias("rung", "cutoff")
    )
    grid = grid.groupBy("stratum", "cutoff").agg(
        F.expr("sum(IF(is_good, count, 0)) AS good"),
        F.expr("sum(IF(is_good AND rung < rejecting, count, 0)) AS false_rejections"),
        F.expr("sum(IF(is_good = (rung < rejecting), count, 0)) AS mistakes"),
    )
    grid = store(grid, "cutoff-ladder")

    alpha = (1 - confidence) / max(grid.count() // len(CANDIDATE_CUTOFFS), 1)
    tested = grid.withColumn(
        "p_value",
        binomial_cdf(F.col("false_rejections"), F.col("good"), max_false_rejection),
    )
    running_max_p_value = F.max("p_value").over(
        Window.partitionBy("stratum").orderBy(F.desc("cutoff"))
    )
    certified = tested.withColumn("worst", running_max_p_value).filter(
        F.col("worst") <= alpha
    )
    best_cutoff = F.expr(
        "min_by(struct(cutoff, good, false_rejections, p_value), struct(mistakes, -cutoff)) AS best"
    )
    return store(
        certified.groupBy("stratum").agg(best_cutoff).select("stratum", "best.*"),
        "cutoffs",
    )


def apply_cutoffs(
    signals: DataFrame, cutoffs: DataFrame, *, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Add `severity`, the stratum's `cutoff`, the `failed_rules` that exceed it and a `kept` flag to each row.

    Only the base rules apply in strata without a certified cutoff.
    """
    cutoffs = broadcast_if_small(
        cutoffs.select(F.col("stratum").alias("calibrated"), "cutoff")
    )
    df = signals.join(cutoffs, F.expr("stratum <=> calibrated"), "left").drop(
        "calibrated"
    )
    failures = [
        F.when(_rule_score(rule) > F.col("cutoff"), F.lit(name))
        for name, rule in rules.items()
    ]
    df = df.withColumns(
        {
            "severity": _severity(rules),
            "failed_rules": F.array_compact(F.array(*failures)),
        }
    )
    return df.withColumn("kept", F.expr("NOT base_failed AND size(failed_rules) = 0"))


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the binomial CDF at `successes` if it is below the mean, or the upper bound 1 otherwise.

    Terms are summed in descending order and truncated once the remainder is negligible at double precision.
    """
    k, n = successes.cast("long"), trials.cast("long")
    log_coefficient = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
    max_term = F.exp(
        log_coefficient
        + k * F.log(F.lit(probability))
        + (n - k) * F.log1p(F.lit(-probability))
    )

    def add_lower_term(acc: Column, i: Column) -> Column:
        term = acc["term"] * i / (n - i + 1) * ((1 - probability) / probability)
        return F.struct(term.alias("term"), (acc["total"] + term).alias("total"))

    indices = F.sequence(
        k, F.greatest(F.lit(0), k - 60 - F.ceil(12 * F.sqrt(k))), F.lit(-1)
    )
    total = F.aggregate(
        indices,
        F.struct(max_term.alias("term"), max_term.alias("total")),
        add_lower_term,
    )["total"]
    return F.when(k < n * probability, total).otherwise(1.0)


def _with_repeated_trigrams(df: DataFrame) -> DataFrame:
    """Add `repeats`, the start positions of trigrams that occur more than once in `words`.

    Sorting makes duplicate trigrams adjacent. Integers sort faster than strings, so the trigram hashes are sorted
    first, with the position packed into the low bits, and only trigrams with a duplicate hash are compared as text.
    """
    to_key = "(word, at) -> (xxhash64(word, words[at + 1], words[at + 2]) << 31) | at"
    is_duplicate_hash = "(key, n) -> ((key ^ get(keys, n - 1)) >>> 31) = 0 OR ((key ^ get(keys, n + 1)) >>> 31) = 0"
    candidate_positions = (
        f"transform(filter(keys, {is_duplicate_hash}), key -> int(key & {2**31 - 1}))"
    )
    to_trigram = "at -> struct(concat_ws(' ', words[at], words[at + 1], words[at + 2]) AS gram, at AS at)"
    is_duplicate_text = "(this, n) -> this.gram = get(windows, n - 1).gram OR this.gram = get(windows, n + 1).gram"
    return (
        df.selectExpr(
            "*",
            f"sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)), {to_key})) AS keys",
        )
        .selectExpr(
            "*",
            f"sort_array(transform({candidate_positions}, {to_trigram})) AS windows",
        )
        .selectExpr("*", f"filter(windows, {is_duplicate_text}).at AS repeats")
    )


def _log_factorial(n: Column) -> Column:
    """Return log(n!). For n > 20, four terms of Stirling's series are accurate to double precision."""
    x = n.cast("double")
    series = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - 1 / (1680 * x**7)
    return F.when(n <= 20, F.log(F.factorial(n))).otherwise(
        x * F.log(x) - x + F.log(2 * F.pi() * x) / 2 + series
    )


def _rule_score(rule: str) -> Column:
    return F.expr(f"IF(n_words = 0, 0, {rule})").cast("double")


def _severity(rules: Mapping[str, str]) -> Column:
    return F.greatest(F.lit(0.0), *map(_rule_score, rules.values()))
