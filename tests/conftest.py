from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables
from tremorlake.limits import BLOCK_ROWS, BROADCAST_BYTES, GROUP_ROWS
from tremorlake.session import local_session
from tremorlake.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = local_session(4, settings)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    tables_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf: dict[str, str | None] = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tight_limits(configure) -> None:
    """Lower the limits so that a few hundred rows exercise the large-table code paths."""
    configure(BROADCAST_BYTES.key, 0)
    configure(GROUP_ROWS.key, 20)
    configure(BLOCK_ROWS.key, 8)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(params=["usual_limits", "tight_limits"])
def any_limits(request: pytest.FixtureRequest) -> None:
    if request.param == "tight_limits":
        request.getfixturevalue("tight_limits")


@pytest.fixture
def far_time_zone(configure) -> None:
    """Use a session time zone with a DST gap from 02:00 to 03:00 on 2026-03-08."""
    configure("spark.sql.session.timeZone", "America/Los_Angeles")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))
