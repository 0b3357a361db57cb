from types import SimpleNamespace

import pytest

from tallyhouse.session import (
    resolve_output_dir,
    run_concurrently,
    new_scratch_dir,
    get_shared_dir,
)


def make_stub_session(master, checkpoint_dir=None):
    """Return a minimal SparkSession stub and a list that records its setCheckpointDir calls."""
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        ),
        recorded_dirs,
    )


def test_uses_configured_checkpoint_dir():
    session, recorded_dirs = make_stub_session("yarn", "hdfs://store/shared")
    assert resolve_output_dir(session, None).startswith("hdfs://store/shared/results/")
    assert new_scratch_dir(session).startswith("hdfs://store/shared/scratch/")
    assert recorded_dirs == []


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_never_falls_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session(master)[0])


def test_local_mode_falls_back_to_temp_dir():
    session, recorded_dirs = make_stub_session("local[2]")
    assert [get_shared_dir(session)] == recorded_dirs


def test_run_concurrently_preserves_result_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
