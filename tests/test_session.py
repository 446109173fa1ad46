"""Finding the shared checkpoint folder, with stand-in session objects."""

import os

import pytest

from loom.session import checkpoint_root, work_dir


class _Context:
    master = "local[2]"

    def __init__(self, current=None):
        self.current = current

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, path):
        self.current = f"file:{path}/ctx"


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Session:
    def __init__(self, current=None, conf=None):
        self.sparkContext = _Context(current)
        self.conf = _Conf(conf or {})


def test_uses_the_context_folder_first():
    s = _Session("hdfs://shared/ckpt/abc", {"spark.checkpoint.dir": "/elsewhere"})
    assert checkpoint_root(s) == "hdfs://shared/ckpt/abc"


def test_registers_the_configured_folder_when_the_context_has_none():
    s = _Session(None, {"spark.checkpoint.dir": "hdfs://shared/ckpt"})
    assert checkpoint_root(s) == "file:hdfs://shared/ckpt/ctx"
    assert s.sparkContext.current == "file:hdfs://shared/ckpt/ctx"


def test_creates_a_private_folder_only_when_nothing_is_set():
    s = _Session()
    root = checkpoint_root(s)
    assert root.startswith("file:") and "loom-checkpoints-" in root
    assert checkpoint_root(s) == root


def test_work_folders_are_fresh_per_run():
    s = _Session("hdfs://shared/ckpt/abc")
    a, b = work_dir(s, "job"), work_dir(s, "job")
    assert a != b and os.path.dirname(a) == os.path.dirname(b) == "hdfs://shared/ckpt/abc/loom/job"


def test_a_cluster_needs_a_shared_folder():
    s = _Session()
    s.sparkContext.master = "spark://machine:7077"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(s)
