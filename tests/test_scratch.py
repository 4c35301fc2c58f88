from types import SimpleNamespace

import pytest

from topicsieve.sources import paths
from topicsieve.sources.scratch import (
    materialize,
    scoped_broadcast,
    new_scratch_path,
    scratch_scope,
)


def make_stub_session(master: str, **conf: str) -> SimpleNamespace:
    """Return a minimal SparkSession stub for resolving the scratch directory."""
    state = {}
    context = SimpleNamespace(
        master=master,
        applicationId="app",
        getCheckpointDir=lambda: state.get("folder"),
        setCheckpointDir=lambda path: state.update(folder=path),
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_path_uses_shared_checkpoint_dir_on_cluster():
    session = make_stub_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session, "hits").startswith(
        "hdfs:///shared/topicsieve-app/hits-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_stub_session(master), "hits")


def test_local_session_creates_unique_paths_under_one_scratch_dir():
    session = make_stub_session("local[2]")
    first, second = (
        new_scratch_path(session, "hits").rpartition("/") for _ in range(2)
    )
    assert first[0] == second[0] and first[2] != second[2]


def test_scope_deletes_only_files_created_inside_it(spark):
    outer_df = materialize(spark.range(3), "outside")
    with scratch_scope(spark):
        inner_files = materialize(spark.range(3), "inside").inputFiles()
    assert outer_df.count() == 3
    assert not any(paths.exists(spark, file) for file in inner_files)


def test_scope_destroys_only_its_own_broadcasts_on_error(spark):
    outer_broadcast = scoped_broadcast(spark, "outside")
    with pytest.raises(ZeroDivisionError), scratch_scope(spark):
        inner_broadcast = scoped_broadcast(spark, "inside")
        raise ZeroDivisionError
    assert (
        outer_broadcast._jbroadcast.isValid()
        and not inner_broadcast._jbroadcast.isValid()
    )
