import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from siftgate import Warehouse, build_session
from tests.awkward import write_edge_case_warehouse
from tests.builders import write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={temp_dir / 'derby.log'}",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving time; the session time zone must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory, sample_dir: str) -> str:
    return write_edge_case_warehouse(
        tmp_path_factory.mktemp("awkward"), rules_from=sample_dir
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Warehouse]:
    """Return a factory that builds a warehouse from rows keyed by table name."""
    return lambda **tables: Warehouse.from_parquet(
        spark, write_warehouse(tmp_path_factory.mktemp("tables"), **tables)
    )


@pytest.fixture
def written(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[DataFrame]:
    """Capture every DataFrame written during the test, since a job's main computation runs in its writes."""
    df_class, written_dfs = type(spark.range(0)), []
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: written_dfs.append(df) or get_writer(df))
    )
    return written_dfs
