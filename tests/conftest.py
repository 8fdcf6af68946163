import pytest

from aislewise.operators import joins
from aislewise.session import build_session
from aislewise.sources.folders import Folder

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone far from UTC, so every test also checks time zone independence."""
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, for which the optimizing JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("aislewise-tests", "local[4]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture
def set_conf(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(set_conf, monkeypatch):
    """Force the large-table code paths: disable broadcast joins and treat frequent keys as hot keys."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "PROBE_FRACTION", 1.0)
