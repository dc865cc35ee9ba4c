"""Where persisted intermediate data goes."""

from __future__ import annotations

import pytest

from reportkit.session import run_folder, shared_root


class _Context:
    def __init__(self, master, folder=None):
        self.master, self._folder = master, folder

    def getCheckpointDir(self):
        return self._folder

    def setCheckpointDir(self, folder):
        self._folder = folder


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Session:
    """A stand-in for a session: only what shared_root reads."""

    def __init__(self, master, folder=None, conf=None):
        self.sparkContext, self.conf = _Context(master, folder), _Conf(conf or {})


def test_cluster_without_checkpoint_folder_fails():
    with pytest.raises(RuntimeError, match="No shared checkpoint folder"):
        shared_root(_Session("yarn"))


def test_setting_from_the_session_is_used():
    assert shared_root(_Session("yarn", conf={"spark.checkpoint.dir": "hdfs://nn/ckpt/"})) == "hdfs://nn/ckpt"
    assert shared_root(_Session("yarn", folder="s3a://bucket/ckpt")) == "s3a://bucket/ckpt"


def test_local_session_gets_a_fresh_folder_once():
    s = _Session("local[2]")
    first = shared_root(s)
    assert first and shared_root(s) == first


def test_run_folders_are_unique(spark):
    assert run_folder(spark, "job") != run_folder(spark, "job")
