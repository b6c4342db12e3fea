"""File stream sources, and helpers for replaying stored tables through a streaming job."""

import math
import re
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from siftgate.concurrency import run_in_parallel
from siftgate.sources.files import Folder, scratch_folder
from siftgate.sources.warehouse import Warehouse, check_schema, parquet_path
from siftgate.streaming.base import StreamJob

BATCHES = 3

_MIN_ROWS_PER_TASK = 20_000
_MAX_FIRST_FILES = 200


def stream_table(
    spark: SparkSession,
    path: str,
    name: str,
    schema: StructType | None = None,
    **options: str | int,
) -> DataFrame:
    """Read existing and new Parquet files in a folder as a stream of the named table.

    If `schema` is omitted, it is inferred from the existing files.
    """
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    return check_schema(
        reader.options(maxFileAge="36500d", **options).parquet(path), name
    )


def replay(
    spark: SparkSession,
    data_dir: str,
    job_class: type[StreamJob],
    batches: int = BATCHES,
) -> StreamJob:
    """Run a new job over a Parquet warehouse in roughly `batches` micro-batches, and return the job.

    The job is stopped after its first batch and resumed from its checkpoint to simulate a redeployment.
    """
    warehouse = Warehouse.from_parquet(spark, data_dir)
    root = scratch_folder(spark, "stream")
    prepare_source = partial(_prepare_replay_source, spark, data_dir, batches)
    sources = run_in_parallel(
        spark, *(partial(prepare_source, name) for name in job_class.sources)
    )
    # Each state partition adds a state store and an output file per batch, so use fewer for small tables.
    target = max(
        sum(src.rows for src in sources) // _MIN_ROWS_PER_TASK,
        spark.sparkContext.defaultParallelism // 2,
        1,
    )
    partitions = min(target, int(spark.conf.get("spark.sql.shuffle.partitions")))
    for first_batch_only in (True, False):
        job = job_class(spark, root.path, warehouse)
        streams = [src.stream(spark, batches, first_batch_only) for src in sources]
        job.start(*streams, partitions=partitions).awaitTermination()
    return job


@dataclass(frozen=True)
class _ReplaySource:
    """A source table stored in enough files to supply every micro-batch."""

    name: str
    path: str
    schema: StructType
    files: list[str]
    rows: int

    def stream(
        self, spark: SparkSession, batches: int, first_batch_only: bool
    ) -> DataFrame:
        names = sorted(unquote(file.rpartition("/")[2]) for file in self.files)
        files_per_batch = math.ceil(len(names) / batches)
        options = {"maxFilesPerTrigger": files_per_batch}
        if first_batch_only:
            escaped = (
                re.sub(r"\W", r"\\\g<0>", name)
                for name in names[: min(files_per_batch, _MAX_FIRST_FILES)]
            )
            options["pathGlobFilter"] = "{" + ",".join(escaped) + "}"
        return stream_table(spark, self.path, self.name, self.schema, **options)


def _prepare_replay_source(
    spark: SparkSession, data_dir: str, batches: int, name: str
) -> _ReplaySource:
    """Use the table in place if it has a file per batch; otherwise copy its full rows, in order, to smaller files."""
    path = parquet_path(data_dir, name)
    source_df = spark.read.parquet(path)
    files = source_df.inputFiles()
    row_count = source_df.count()
    if len(files) >= batches:
        return _ReplaySource(name, path, source_df.schema, files, row_count)

    validated_df = check_schema(source_df, name)
    rows_per_batch = math.ceil(max(row_count, 1) / batches)
    files_per_batch = min(
        math.ceil(rows_per_batch / _MIN_ROWS_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    scratch_path = scratch_folder(spark, "feed").path
    validated_df.write.option(
        "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
    ).parquet(scratch_path)
    return _ReplaySource(
        name,
        scratch_path,
        validated_df.schema,
        Folder(spark, scratch_path).children(),
        row_count,
    )
