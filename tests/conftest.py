from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rooftally.operators import skew
from rooftally.plans import staging
from rooftally.plans.workspace import Workspace
from rooftally.session import build_session, session_settings
from tests.awkward_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local SparkSession that retries a failed task once and uses a time zone with daylight saving."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Test queries are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.session.timeZone": "Europe/Madrid",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(), files=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def frame(
    spark: SparkSession,
) -> Callable[[Iterable[tuple], StructType | str], DataFrame]:
    """Return a factory that creates a DataFrame from tuples and a schema."""

    def create_df(rows: Iterable[tuple], schema: StructType | str) -> DataFrame:
        return staging.create_local_df(
            spark,
            rows,
            StructType.fromDDL(schema) if isinstance(schema, str) else schema,
        )

    return create_df


@pytest.fixture
def workspace(spark: SparkSession, tmp_path: Path) -> Workspace:
    return Workspace(spark, str(tmp_path / "out"))


@pytest.fixture
def nothing_is_small(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force the large-data code paths: three rows count as large, and a key with eight rows is a hot key."""
    monkeypatch.setattr(staging, "MAX_LOCAL_ROWS", 2)
    monkeypatch.setattr(staging, "MAX_LOCAL_BYTES", 1_000)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 7)


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest) -> None:
    """Run a test against both the small-data and large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("nothing_is_small")


@pytest.fixture
def plans_run(spark: SparkSession) -> Callable[[Callable[[], object]], list[str]]:
    """Return a helper that captures the physical plan of every query a function runs, including intermediate ones."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_executions(count: int) -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList().takeRight(count)
        return [executions.apply(index) for index in range(executions.size())]

    def get_last_id() -> int:
        return max(
            (execution.executionId() for execution in get_executions(1)), default=-1
        )

    def capture_plans(action: Callable[[], object]) -> list[str]:
        start_id = get_last_id()
        explain_conf = {
            "spark.sql.ui.explainMode": "formatted",
            "spark.sql.maxMetadataStringLength": "10000",
        }
        with session_settings(spark, explain_conf):
            action()
        return [
            e.physicalPlanDescription()
            for e in get_executions(get_last_id() - start_id)
            if e.executionId() > start_id
        ]

    return capture_plans
