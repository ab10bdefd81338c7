"""The shared work folder: read from the session, made only on a local master."""

import pytest

from ledgerflow.session import checkpoint_dir, new_work_path


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master, folder=None):
        self.master = master
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    """A stand-in with only what the folder lookup reads."""

    def __init__(self, master, conf=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master)


def test_configured_folder_is_used():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/work/"})
    assert checkpoint_dir(session) == "hdfs:///shared/work"
    assert session.sparkContext.getCheckpointDir() == "hdfs:///shared/work/"
    assert new_work_path(session, "x").startswith("hdfs:///shared/work/x-")


def test_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(_Session("yarn"))


def test_local_master_gets_a_folder_of_its_own():
    session = _Session("local[4]")
    folder = checkpoint_dir(session)
    assert folder and session.conf.get("spark.checkpoint.dir") == folder
