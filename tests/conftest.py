import os

import pytest

from martloom.scratch import create_scratch_database
from martloom.session import build_session, session_settings
from tests.odd_tables import write_edge_case_tables
from tests.skewed_tables import write_skewed_copy

# Disable broadcast joins to exercise hot key detection, salting and slicing.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NON_UTC_TIME_ZONE_CONF = {"spark.sql.session.timeZone": "Pacific/Chatham"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    java_options = [
        # Use a zone with daylight saving time; results must not depend on the JVM time zone.
        "-Duser.timezone=Europe/Berlin",
        f"-Dderby.stream.error.file={tmp_dir}/derby.log",
        # Test queries are too short to benefit from the optimizing JIT compiler.
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    ]
    session = build_session(
        settings={
            "spark.master": "local[*]",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(java_options),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def larger_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def skewed_tables(tiny_tables, tmp_path_factory):
    edge_case_dir, skewed_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("odd", "skewed")
    )
    write_edge_case_tables(tiny_tables, edge_case_dir)
    write_skewed_copy(edge_case_dir, skewed_dir)
    return skewed_dir


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture
def far_time_zone(spark):
    with session_settings(spark, NON_UTC_TIME_ZONE_CONF):
        yield


@pytest.fixture
def database(spark):
    return create_scratch_database(spark)
