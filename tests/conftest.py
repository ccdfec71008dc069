import os
from contextlib import contextmanager
from functools import partial

import pytest

from shelfgauge.session import create_session
from tests import samples
from tests.helpers import changed_settings, plans_for_huge_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "local[*]",
        {
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_tables():
    """Return the path to a sample dataset with about 6,000 fact rows."""
    return sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    """Return the path to a sample dataset with about 60,000 fact rows."""
    return sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return samples.write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return samples.write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["awkward_tables", "medium_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def stopping(monkeypatch):
    """Return a context manager that injects and expects a failure before or `after` a method's first call."""

    @contextmanager
    def inject_failure(target, method_name, *, after=False):
        original = getattr(target, method_name)

        def fail(*args):
            if after:
                original(*args)
            raise InterruptedError("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(target, method_name, fail)
            yield

    return inject_failure


@pytest.fixture
def settings(spark):
    return partial(changed_settings, spark)


@pytest.fixture
def as_if_huge(spark):
    with plans_for_huge_tables(spark):
        yield
