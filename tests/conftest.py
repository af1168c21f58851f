import pytest

from sirena.session import start_session
from sirena.sources.outputs import OutputFolder
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    # DST skips midnight in this time zone, which exposes any unintended conversion through the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.driver.memory": "4g",
        # Tests run many small queries once each, so the optimizing JIT compiler isn't worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "ERROR",
    }
    return start_session("local[*]", settings)


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder.at(spark, str(tmp_path / "out"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})
