import os

import pytest

from tests import awkward
from tests.brute_force import load_reference_service
from tests.support import use_small_partitions
from wayclock.runtime import build_session
from wayclock.sources.snapshot import Snapshot


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # The optimising JIT and large memory pages are not worth the overhead for many tiny jobs.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC -Xmn512m"
        ),
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # With isolation, each stream's cloned session recompiles and starts new Python workers.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # The test data has timestamps in this zone's DST gap, exposing any time zone conversion.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("wayclock-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_folder(data_folder):
    return os.path.join(data_folder, "sf0.001")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return awkward.write_snapshot(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def snapshot(spark, awkward_folder):
    return Snapshot(spark, awkward_folder)


@pytest.fixture(params=["sample", "awkward"])
def snapshot_folder(request, spark):
    """Yield the sample folder (default settings) or the edge-case folder (small partitions)."""
    folder = request.getfixturevalue(f"{request.param}_folder")
    if request.param == "sample":
        yield folder
    else:
        with use_small_partitions(spark):
            yield folder


@pytest.fixture
def service(snapshot_folder):
    return load_reference_service(snapshot_folder)
