import os
from contextlib import ExitStack
from functools import wraps
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from conferente.runtime.session import build_session, changed_settings
from conferente.sources.documents import InvoiceReader
from tests.support.awkward import make_edge_case_tables
from tests.support.documents import document
from tests.support.plans import CLUSTER_SETTINGS, assert_scalable
from tests.support.tables import make_file_row, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Retry failed tasks, as on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": 8,
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def bulky_inbox(spark, tmp_path, monkeypatch):
    """Return a data directory with 8 MB of files per core, and the file count.

    The reader is patched to raise `MemoryError` on batches larger than 4 MB.
    """
    read_batch = InvoiceReader.read_batch
    num_files = 32 * spark.sparkContext.defaultParallelism

    @wraps(read_batch)
    def read_batch_with_memory_limit(reader, contents):
        if contents.nbytes > 4 * 2**20:
            raise MemoryError(f"a batch of {contents.nbytes} bytes")
        return read_batch(reader, contents)

    monkeypatch.setattr(InvoiceReader, "read_batch", read_batch_with_memory_limit)
    # Synthetic invoices, padded with spaces.
    files = [
        make_file_row(f"raw/{n}.xml", document(str(n)) + b" " * 2**18)
        for n in range(num_files)
    ]
    return write_tables(tmp_path / "bulky", files=files), num_files


@pytest.fixture(scope="session", autouse=True)
def every_written_plan_is_scalable():
    """Assert that every write's query plan is scalable, since jobs do most of their work there."""
    original_write = DataFrame.write.fget

    def checked_write(df):
        assert_scalable(df)
        return original_write(df)

    with patch.object(DataFrame, "write", property(checked_write)):
        yield


@pytest.fixture
def settings(spark):
    """Override session settings for the duration of the test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(changed_settings(spark, overrides))


@pytest.fixture
def like_a_cluster(settings):
    settings(CLUSTER_SETTINGS)
