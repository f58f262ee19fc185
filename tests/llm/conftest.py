from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from starprep import limits
from starprep.llm.blocks import BLOCK_BYTES, FAN_OUT
from starprep.llm.decontamination import INDEX_BYTES
from starprep.llm.sharding import CELL_GROUPS

STRESS_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    limits.BROADCAST_BYTES.setting: -1,
    limits.RANGE_ROWS.setting: 40,
    limits.GROUP_ROWS.setting: 80,
    limits.TASK_LINKS.setting: 30,
    BLOCK_BYTES.setting: 20_000,
    FAN_OUT.setting: 3,
    INDEX_BYTES.setting: 6_000,
    CELL_GROUPS.setting: 50,
}


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a session whose low limits split a small corpus into many blocks, cells and ranges."""
    session = spark.newSession()
    for name, value in STRESS_SETTINGS.items():
        session.conf.set(name, str(value))
    return session


@pytest.fixture(params=["spark", "cramped"])
def session(request):
    """Run a test once with the default size limits and once with the stress settings."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def realistic(medium_data) -> list[tuple[int, str]]:
    table = pq.read_table(f"{medium_data}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
