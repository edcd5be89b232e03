"""Inbox sources: the `.xml` files directly under one directory, on disk or stored in a table."""

from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from conferente.runtime.filesystem import HadoopPath
from conferente.runtime.scratch import materialize
from conferente.schemas import FILES
from conferente.sources import documents
from conferente.sources.tables import read_table

INBOX_FOLDER = "raw"
INVOICE_SUFFIX = ".xml"


class Inbox(Protocol):
    """Input interface for load jobs: list the file names first, then read only the needed files."""

    spark: SparkSession

    def names(self) -> DataFrame:
        """Return the file names (`arquivo`) without reading any content."""

    def files(self, names_df: DataFrame | None = None) -> DataFrame:
        """Return `arquivo` and `conteudo` for the given files (default: all), read in parallel."""


class FolderInbox:
    """An inbox backed by a directory on a shared disk, HDFS or an object store.

    Spark's `binaryFile` source skips empty files and names starting with `_` or `.`, which must
    appear in the ledger, and it would reopen every previously loaded file on each run. Here,
    tasks open only the requested files.

    Listing a directory runs in a single task. For large directories, set `listing` to the path of
    a Parquet manifest table to which producers append each file's `caminho`, starting with the
    directory name (e.g. `raw/a.xml`). The manifest is scanned in parallel on every load, and the
    directory is never listed.
    """

    def __init__(self, spark: SparkSession, folder: str, listing: str | None = None):
        self.spark = spark
        self._folder = HadoopPath(spark, str(folder)).uri
        self._listing = listing

    def names(self) -> DataFrame:
        if self._listing is None:
            list_fn = partial(documents.list_files, self._folder)
            names_df = self.spark.range(1, numPartitions=1).mapInArrow(
                list_fn, "arquivo string"
            )
        else:
            manifest_df = self.spark.read.parquet(str(self._listing))
            folder_name = self._folder.rstrip("/").rpartition("/")[2]
            names_df = _select_folder_files(manifest_df, folder_name).distinct()
        # Materialize the listing so it stays stable as new files arrive and Spark knows its size.
        return materialize(names_df.filter(names_df.arquivo.endswith(INVOICE_SUFFIX)))

    def files(self, names_df: DataFrame | None = None) -> DataFrame:
        requested_df = repartition_across_cores(
            (self.names() if names_df is None else names_df).select("arquivo")
        )
        read_fn = partial(documents.read_files, self._folder)
        return requested_df.mapInArrow(read_fn, "arquivo string, conteudo binary")


class TableInbox:
    """An inbox backed by one directory in a files table (`caminho`, `conteudo`).

    This layout scales to billions of files.
    """

    def __init__(self, files_df: DataFrame, folder: str = INBOX_FOLDER):
        self.spark = files_df.sparkSession
        self._files = read_folder_files(files_df, folder)

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, folder: str = INBOX_FOLDER
    ) -> "TableInbox":
        """Create an inbox for `folder` from the files table in `data_dir`."""
        return cls(read_table(spark, data_dir, FILES), folder)

    def names(self) -> DataFrame:
        return self._files.select("arquivo")

    def files(self, names_df: DataFrame | None = None) -> DataFrame:
        files_df = (
            self._files
            if names_df is None
            else self._files.join(names_df, "arquivo", "left_semi")
        )
        # XML compresses well, so even a few Parquet files take far longer to parse than to scan.
        needs_repartition = (
            len(self._files.inputFiles()) < self.spark.sparkContext.defaultParallelism
        )
        return repartition_across_cores(files_df) if needs_repartition else files_df


def read_folder_files(files_df: DataFrame, folder: str = INBOX_FOLDER) -> DataFrame:
    """Select `arquivo` and `conteudo` for the invoice files directly under `folder`."""
    return _select_folder_files(files_df, folder, "conteudo")


def _select_folder_files(files_df: DataFrame, folder: str, *columns: str) -> DataFrame:
    path, prefix = col("caminho"), f"{folder}/"
    name = substr(path, lit(len(prefix) + 1))
    is_inbox_file = (
        path.startswith(prefix) & path.endswith(INVOICE_SUFFIX) & ~name.contains("/")
    )
    return files_df.filter(is_inbox_file).select(name.alias("arquivo"), *columns)


def repartition_across_cores(files_df: DataFrame) -> DataFrame:
    """Repartition by file name into one partition per core, regardless of data size."""
    return files_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, "arquivo"
    )
