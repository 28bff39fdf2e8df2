"""The shared checkpoint folder comes from the session and is never invented."""

from __future__ import annotations

import pytest

from ledgerlens.session import checkpoint_root, job_folder, materialize, scratch_path


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _NoContextSession:
    """Stands in for a session that exposes no SparkContext (as under Spark Connect)."""

    def __init__(self, value):
        self.conf = _Conf(value)

    @property
    def sparkContext(self):
        raise RuntimeError("no SparkContext here")


def test_checkpoint_root_reads_the_setting():
    assert checkpoint_root(_NoContextSession("hdfs:///shared/ckpt")) == "hdfs:///shared/ckpt"
    first = scratch_path(_NoContextSession("hdfs:///shared/ckpt/"), "x")
    assert first.startswith("hdfs:///shared/ckpt/ledgerlens-x-")
    assert first != scratch_path(_NoContextSession("hdfs:///shared/ckpt/"), "x")


def test_checkpoint_root_refuses_to_guess():
    with pytest.raises(RuntimeError):
        checkpoint_root(_NoContextSession(None))


def test_live_session_has_a_checkpoint_folder(spark):
    assert checkpoint_root(spark)


def test_tables_of_a_job_share_one_folder():
    session = _NoContextSession("hdfs:///shared/ckpt")
    with job_folder(session, "job") as folder:
        assert folder.startswith("hdfs:///shared/ckpt/ledgerlens-job-")
        assert scratch_path(session, "x").startswith(f"{folder}/ledgerlens-x-")
        with job_folder(session, "part") as part:
            assert part.startswith(f"{folder}/") and scratch_path(session, "x").startswith(f"{part}/")
        assert scratch_path(session, "x").startswith(f"{folder}/ledgerlens-x-")
    assert scratch_path(session, "x").startswith("hdfs:///shared/ckpt/ledgerlens-x-")


def test_results_of_a_job_outlive_its_block(spark):
    with job_folder(spark, "job") as folder:
        numbers = materialize(spark.range(3), "numbers")
    assert numbers.count() == 3
    # Spark writes local addresses in several ways.
    assert all(folder.removeprefix("file:").lstrip("/") in file for file in numbers.inputFiles())
