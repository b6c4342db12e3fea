"""Helpers for reading a corpus, preparing text columns and materializing intermediate results."""

from functools import reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftgate.functions.sqltext import quoted
from siftgate.session import scoped_settings
from siftgate.sources.files import materialize

WHITE_SPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"
FOLDS = 5

_OTHER_INLINE_WHITESPACE = "\t\v\f\r"
# Keep Arrow batches small: the JVM and the Python worker each hold one or two in off-heap memory.
_SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "15m"}
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    **_SMALL_BATCH_SETTINGS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or spaces."""
    return F.col(quoted(name))


def sanitize_text_column(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def normalize_inline_whitespace(text: Column) -> Column:
    """Replace ASCII whitespace other than newlines with spaces, to avoid a much slower regex split."""
    replaced = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")),
        _OTHER_INLINE_WHITESPACE,
        text,
    )
    # Spark searches binary values about twice as fast as strings.
    conditions = (
        F.contains(text.cast("binary"), F.lit(char.encode()))
        for char in _OTHER_INLINE_WHITESPACE
    )
    return F.when(reduce(or_, conditions), replaced).otherwise(text)


def split_on_whitespace(text: Column) -> Column:
    """Split text on whitespace, keeping the empty strings between consecutive separators."""
    return F.split(
        F.replace(normalize_inline_whitespace(text), F.lit("\n"), F.lit(" ")), " "
    )


def extract_words(text: Column) -> Column:
    """Return the non-empty words in the text, equivalent to all matches of `WORD`."""
    return F.array_remove(split_on_whitespace(text), "")


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name to avoid collisions with the caller's columns."""
    return f"_{prefix}_{uuid4().hex[:12]}"


def in_fold(id_col: str, fold: int) -> Column:
    """Return a predicate for one of five folds, assigned by CRC-32 of the id as a string. Null ids match no fold."""
    return (F.crc32(column(id_col).cast("string")) % FOLDS).eqNullSafe(fold)


def store(df: DataFrame, step_name: str) -> DataFrame:
    """Materialize a step's result to shared storage and clean up its shuffle files, which are no longer needed."""
    with scoped_settings(df.sparkSession, _STEP_SETTINGS):
        return materialize(df, step_name)


def prefer_small_batches(spark: SparkSession) -> None:
    """Use small Arrow batches for the rest of the session, unless a batch size is already configured."""
    for name, value in _SMALL_BATCH_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, None) or value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, for stages that are compute-heavy relative to their data size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
