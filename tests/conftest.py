from __future__ import annotations

import os
from pathlib import Path

import pytest

from starprep import limits
from starprep.runtime import build_session
from tests import datasets

# Tests run thousands of tiny queries, which finish before C2 JIT compilation would pay off.
_FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

STRESS_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    limits.BROADCAST_BYTES.setting: "-1",
    limits.RANGE_ROWS.setting: "7",
    limits.GROUP_ROWS.setting: "12",
    limits.TRIM_VALUES.setting: "12",
    limits.TASK_LINKS.setting: "3",
}


@pytest.fixture(scope="session", autouse=True)
def no_real_database():
    """Unset database environment variables so that publishing cannot overwrite real tables."""
    with pytest.MonkeyPatch.context() as patch:
        for name in ("DB_URL", "DB_HOST"):
            patch.delenv(name, raising=False)
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            # `stage_totals` needs every stage, and Spark evicts skipped stages first.
            "spark.ui.retainedStages": "1000000",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _FAST_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_dir / "checkpoints"))
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session with size limits so low that a few rows take the 100 TB code paths."""
    session = spark.newSession()
    for name, value in STRESS_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(params=["spark", "strained"])
def session(request):
    """Run a test once with the default size limits and once with the stress settings."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return datasets.write_data_dir(
        tmp_path_factory.mktemp("awkward"), datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return datasets.write_data_dir(tmp_path_factory.mktemp("empty"), {})
