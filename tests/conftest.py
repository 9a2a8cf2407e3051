import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests import made_up_shop
from tests.brute_force.shop import ReferenceShop
from tillstream.operators import skew
from tillstream.session import build_session
from tillstream.tables.folders import Folder

# On small test inputs, query planning and compilation dominate the runtime.
FAST_STARTUP_CONFIG = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tillstream-tests",
        {
            "spark.master": "local[4]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "3",
            # Results must not depend on the session time zone, so use a half-hour offset with a DST change on 7 April.
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
            **FAST_STARTUP_CONFIG,
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample archives sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def shop(tmp_path_factory):
    """Return a reference shop backed by a small synthetic archive with ties, duplicates and malformed payloads."""
    return ReferenceShop(made_up_shop.write(tmp_path_factory.mktemp("archive")))


@pytest.fixture
def eager_salting(monkeypatch):
    """Lower the hot-key threshold so that small inputs exercise the salted joins."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 3)


@pytest.fixture
def stop_at(monkeypatch):
    """Return a context manager that injects a failure into a ``Folder`` operation.

    ``with stop_at(operation, path_fragment):`` asserts that the job fails when it runs that operation on a path
    containing ``path_fragment``.
    """

    @contextmanager
    def inject_failure(operation, path_fragment):
        original = getattr(Folder, operation)

        def fail_on_matching_path(folder, name, *args):
            if path_fragment in folder / name:
                raise OSError("stopped on purpose")
            return original(folder, name, *args)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(Folder, operation, fail_on_matching_path)
            yield

    return inject_failure
