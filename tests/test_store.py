import shutil
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from conferente.runtime.frames import literal_frame
from conferente.runtime.scratch import materialize, scratch_scope, get_shared_folder
from conferente.schemas import Table

PAIRS_TABLE = Table("pairs", {"k": "string", "v": "int"}, key=("k",), nullable_key=True)
OTHER_TABLE = Table("other")


def make_pairs_df(spark, *rows):
    return literal_frame(spark, rows, PAIRS_TABLE.ddl)


def get_input_paths(df):
    return [Path(uri.removeprefix("file:")) for uri in df.inputFiles()]


def test_scratch_scope_deletes_only_its_own_intermediate_tables(spark):
    outer_df = materialize(spark.range(2))
    with scratch_scope(spark):
        scoped_paths = get_input_paths(materialize(spark.range(3)))
        assert all(path.exists() for path in scoped_paths)
    assert not any(path.exists() for path in scoped_paths)
    assert outer_df.count() == 2
    assert scoped_paths[0].is_relative_to(
        get_shared_folder(spark).removeprefix("file:")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
