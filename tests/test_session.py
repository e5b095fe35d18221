from types import SimpleNamespace

import pytest

from dockpulse.session import checkpoint_root, saved, work_dir


def _session(master, folder=None):
    """A stand-in with the settings that ``checkpoint_root`` reads."""
    values = {"spark.checkpoint.dir": folder} if folder else {}
    # a running session refuses to change this setting, so there is no set()
    conf = SimpleNamespace(get=lambda key, default=None: values.get(key, default))
    context = SimpleNamespace(master=master, applicationId="app-1", getConf=lambda: SimpleNamespace(get=lambda key, default=None: default))
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_work_dirs_are_new_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(root + "/job-") and b.startswith(root + "/job-")


def test_only_a_local_session_may_do_without_a_shared_folder():
    local = _session("local[2]")
    assert checkpoint_root(local) == checkpoint_root(local)
    for master in ("spark://host:7077", "yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            checkpoint_root(_session(master))
        assert checkpoint_root(_session(master, "s3a://work/")) == "s3a://work"


def test_saved_tables_read_back_whole(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "n int, t string")
    again = saved(df, "pairs")
    assert again.schema == df.schema and sorted(again.collect()) == sorted(df.collect())
