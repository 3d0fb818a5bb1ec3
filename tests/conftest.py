import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from airwarden.session import build_session, overridden
from tests.awkward import make_edge_case_tables
from tests.support import write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "2g",
        "spark.sql.shuffle.partitions": "4",
        # The default manager spawns a shell for every rename on local disk, which dominates small-batch runtime.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so use one with DST and a half-hour offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths: sequence slicing, tiling, rule pagination and shuffle joins for lookups."""
    settings = {
        "spark.airwarden.sliceRows": "16",
        "spark.airwarden.sensorsPerBlock": "2",
        "spark.airwarden.rulesPerPage": "2",
        "spark.airwarden.broadcastRows": "3",
    }
    with overridden(spark, settings):
        yield


@pytest.fixture(scope="session")
def awkward_archive(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_archive(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())
