import json
import os
import re
from collections import Counter
from contextlib import contextmanager

import pytest

from tests import samples
from txrisk.operators.skew import HOT_ROWS_SETTING
from txrisk.session import build_session
from txrisk.sources import files


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Test jobs are too short to benefit from the optimising (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Results must not depend on the session time zone, so test with an unusual UTC offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("txrisk tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def configured(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_conf(settings):
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def as_if_large(configured):
    """Force large-table code paths: lower the hot-key threshold to 12 rows and disable automatic broadcast joins."""
    with configured({HOT_ROWS_SETTING: 12, "spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture
def traffic(spark, tmp_path_factory):
    """Return a context manager that collects `read`, `shuffled` and `wrote` record counts from the event log."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )

    @contextmanager
    def collect_metrics():
        record_counts = Counter()
        log_dir = tmp_path_factory.mktemp("events")
        listener_args = (
            "log",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            *listener_args, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield record_counts
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for line in (log_dir / "log").read_bytes().splitlines():
            if metrics := json.loads(line).get("Task Metrics"):
                record_counts["read"] += metrics["Input Metrics"]["Records Read"]
                record_counts["shuffled"] += metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                record_counts["wrote"] += metrics["Output Metrics"]["Records Written"]

    return collect_metrics


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a context manager that simulates a crash just before a marker file matching the pattern is written."""
    original_write_text = files.write_text

    @contextmanager
    def inject_crash(pattern="_published"):
        def write_or_crash(spark, path, text=""):
            if re.search(pattern, "/".join(path.split("/")[-3:])):
                raise SimulatedCrash
            original_write_text(spark, path, text)

        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(files, "write_text", write_or_crash)
            yield

    return inject_crash


def _test_data_path(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir():
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return samples.write_dataset(
        tmp_path_factory.mktemp("awkward"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return samples.write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def model_dir(awkward_dir):
    """Return the directory containing the small hand-built test model."""
    return awkward_dir
