"""Tests for intermediate storage locations, concurrent jobs and executor dependencies."""

import subprocess
import sys
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import cloudpickle

from cartcast import runtime
from cartcast.model.network import Network
from tests.support.awkward import generate_model_weights


def make_stub_session(master, conf):
    """Return a minimal SparkSession stub for resolving the shared folder."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_use_configured_shared_folder():
    spark = make_stub_session(
        "yarn", {runtime.SHARED_FOLDER_SETTING: "hdfs:///shared/"}
    )
    first_path = runtime.new_scratch_path(spark)
    second_path = runtime.new_scratch_path(spark)
    assert first_path != second_path and first_path.startswith(
        "hdfs:///shared/cartcast-"
    )


def test_cluster_never_falls_back_to_local_folder():
    with pytest.raises(RuntimeError, match=runtime.SHARED_FOLDER_SETTING):
        runtime.get_shared_folder(make_stub_session("yarn", {}))


def test_local_mode_reuses_temporary_folder():
    spark = make_stub_session("local[4]", {})
    assert runtime.get_shared_folder(spark) == runtime.get_shared_folder(spark)


def test_concurrent_jobs_all_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_executors_can_run_network_without_package_installed():
    network = Network(
        np.concatenate([weights for _, _, weights in generate_model_weights()])
    )
    script = """if True:
        import pickle, sys, numpy
        sys.modules["cartcast"] = None
        pickle.load(sys.stdin.buffer).probabilities(numpy.ones((1, 8)), numpy.ones((1, 30)))
    """
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(network), check=True
    )
