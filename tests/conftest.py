import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quotemill.session import session_builder

# On a local disk, the default manager starts a subprocess for every rename.
PLAIN_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

_OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session in a time zone with DST, to catch results that depend on the session time zone."""
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.streaming.checkpointFileManagerClass", PLAIN_FILE_MANAGER)
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def setting(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_values = {}

    def set_conf(name: str, value: str) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(setting, monkeypatch):
    """Force large-input code paths on small data: shuffle joins, key salting, group slicing and graph contraction."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr("quotemill.operators.ordered.MIN_SLICE_ROWS", 4)
    monkeypatch.setattr("quotemill.operators.joins.ROWS_PER_CELL", 10)
    monkeypatch.setattr("quotemill.operators.components.MAX_EDGES_IN_ONE_TASK", 0)


@pytest.fixture
def each_case(request):
    """Run a check with the current test case's parameters and propagate any exception.

    Checks mostly wait on small Spark jobs, so the first case runs the checks for all of a test's cases in a thread pool.
    """
    node = request.node

    def run(check) -> None:
        if _OUTCOME_KEY not in node.stash:
            with ThreadPoolExecutor(max_workers=4) as pool:
                for case in request.session.items:
                    if (
                        case.parent is node.parent
                        and case.originalname == node.originalname
                    ):
                        case.stash[_OUTCOME_KEY] = pool.submit(
                            check, **case.callspec.params
                        )
        node.stash[_OUTCOME_KEY].result()

    return run
