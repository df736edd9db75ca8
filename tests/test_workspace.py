"""Where jobs put their folders."""

import pytest

from balcao.plans import workspace


class _Context:
    def __init__(self, master, current=None):
        self.master = master
        self._dir = current

    def getCheckpointDir(self):
        return self._dir

    def setCheckpointDir(self, path):
        self._dir = path


class _Conf:
    def __init__(self, values):
        self._values = values

    def get(self, key, default=None):
        return self._values.get(key, default)


class _Session:
    def __init__(self, master, conf=None, current=None):
        self.sparkContext = _Context(master, current)
        self.conf = _Conf(conf or {})


def test_cluster_session_needs_a_shared_checkpoint_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.checkpoint_dir(_Session("spark://cluster:7077"))


def test_configured_folder_is_used_and_local_sessions_get_one():
    shared = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ckpt"})
    assert workspace.checkpoint_dir(shared) == "hdfs:///shared/ckpt"
    assert workspace.new_folder(shared, "x").startswith("hdfs:///shared/ckpt/x-")
    already = _Session("yarn", current="s3a://bucket/ckpt")
    assert workspace.checkpoint_dir(already) == "s3a://bucket/ckpt"
    assert workspace.checkpoint_dir(_Session("local[2]"))
