import pytest

from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import start_session
from tallyhouse.settings import EXTRACT_TIMESTAMP, Settings
from tallyhouse.sources.files import LOCAL_DISK_TUNING_KEY, Folder
from tests.marketplace import generate_dirty_marketplace
from tests.support import Stopped, write_tables

TEST_SESSION_CONF = {
    LOCAL_DISK_TUNING_KEY: "true",
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark():
    session = start_session("local[*]", TEST_SESSION_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """A directory of raw tables containing nulls, duplicates, orphaned records and boundary values."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_dirty_marketplace())


@pytest.fixture(scope="session")
def built(spark, odd_dir, tmp_path_factory):
    """A warehouse fully built from `odd_dir`. Tests must not modify its models."""
    root = str(tmp_path_factory.mktemp("warehouse"))
    return Warehouse(spark, odd_dir, root, Settings(built_at=EXTRACT_TIMESTAMP)).build(
        "all"
    )


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a function that injects a one-time failure between writing a table's files and committing them."""

    def inject_failure(table_name: str) -> None:
        original_create_text = Folder.create_text

        def failing_create_text(folder: Folder, name: str, text: str) -> None:
            if folder.path.endswith(f"/{table_name}"):
                monkeypatch.setattr(Folder, "create_text", original_create_text)
                raise Stopped(table_name)
            original_create_text(folder, name, text)

        monkeypatch.setattr(Folder, "create_text", failing_create_text)

    return inject_failure
