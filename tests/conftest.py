"""Shared pytest fixtures."""

from contextlib import contextmanager

import pytest
from alsoliked.learning import factors
from alsoliked.operators import prediction, products
from alsoliked.session import build_session
from alsoliked.sources.store import TableStore
from tests.samples import WORKED_EXAMPLE, skewed_ratings
from tests.support import make_df


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": 8,
        "spark.sql.leafNodeDefaultParallelism": 2,
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("alsoliked tests", settings)
    yield session
    session.stop()


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides Spark SQL settings."""

    @contextmanager
    def override_conf(settings):
        original_settings = {key: spark.conf.get(key) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_settings.items():
                spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def example(spark):
    return make_df(spark, WORKED_EXAMPLE)


@pytest.fixture(scope="session")
def skewed(spark):
    return make_df(spark, skewed_ratings())


@pytest.fixture
def planned_terms(monkeypatch):
    """Spy on ``products._task_count`` to record the number of terms in each planned product."""
    term_counts = []
    original_task_count = products._task_count

    def task_count_spy(spark, n_terms, terms_per_task):
        term_counts.append(n_terms)
        return original_task_count(spark, n_terms, terms_per_task)

    monkeypatch.setattr(products, "_task_count", task_count_spy)
    return term_counts
