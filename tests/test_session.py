"""Where work folders go: the session's checkpoint folder, or a local one only when none is set."""

import os

import pytest

from casework.session import checkpoint_root, work_folder


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    master = "local[2]"

    def __init__(self, folder=None):
        self.folder = folder
        self.set_to = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, d):
        self.set_to = d
        self.folder = d


class _Session:
    def __init__(self, conf_value=None, context_folder=None):
        self.conf = _Conf(conf_value)
        self.sparkContext = _Context(context_folder)


def test_named_folder_is_used_and_never_changed():
    s = _Session("hdfs://cluster/shared/ckpt/")
    assert checkpoint_root(s) == "hdfs://cluster/shared/ckpt"
    assert s.sparkContext.set_to is None
    assert work_folder(s, "job").startswith("hdfs://cluster/shared/ckpt/job-")


def test_context_folder_is_used_when_the_setting_is_absent():
    s = _Session(None, "file:/data/ckpt/abc")
    assert checkpoint_root(s) == "file:/data/ckpt/abc"
    assert s.sparkContext.set_to is None


def test_local_folder_only_when_nothing_is_set():
    s = _Session(None, None)
    root = checkpoint_root(s)
    assert os.path.isdir(root) and s.sparkContext.set_to == root
    assert checkpoint_root(s) == root


def test_a_cluster_needs_the_setting():
    s = _Session(None, None)
    s.sparkContext.master = "spark://host:7077"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(s)
    assert s.sparkContext.set_to is None
