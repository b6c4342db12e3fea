"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names the operators also use, plus one that requires quoting.
CONFLICTING_COLUMNS = "ids leaf variant line words score matches fingerprint node row label stratum start kept a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c\n",
    "one",
    "two Words",
    "Ünïcode ΣΑΣ İstanbul ไทย 漢字 🙂🙂 é\xa0 x\u2003 \ny\u3000\n z\x85 \x1f\x00 \u2028",
    "it's they'll 'd ''s<|endoftext|> <|endoftext|>\n\n\n  12 345\r\n",
    "again " * 80,
]


def prose(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(word(rng.randrange(vocab_size)) for _ in range(num_words))


def word(word_id: int) -> str:
    syllables = "ka to mi ru se na lo pe du fi ga ho".split()
    return syllables[word_id % 12] + (word(word_id // 12) if word_id >= 12 else "")


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with at most three partitions and extra columns to expose name collisions."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def with_edge_case_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign IDs to the given and edge-case texts, then append a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (1, "another text under the same id"), (None, rows[0][1])]


def sorted_tuples(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def uses_python_udf(dfs: Iterable[DataFrame]) -> bool:
    return any(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().sparkPlan().toString()
        )
        for df in dfs
    )
