import pytest

from tickvault.session import ensure_checkpoint_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getConf(self):
        return _Conf({})

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    """A stand-in with only the settings the checkpoint lookup reads (no cluster is started)."""

    def __init__(self, master, settings=None, checkpoint=None):
        self.conf = _Conf(dict(settings or {}))
        self.sparkContext = _Context(master, checkpoint)


def test_cluster_session_without_checkpoint_folder_is_refused():
    with pytest.raises(RuntimeError):
        ensure_checkpoint_dir(_Session("yarn"))


def test_named_folder_is_used_as_is():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs://shared/ckpt"})
    assert ensure_checkpoint_dir(session) == "hdfs://shared/ckpt"
    assert session.sparkContext.checkpoint == "hdfs://shared/ckpt"


def test_context_folder_is_adopted():
    session = _Session("k8s://cluster", checkpoint="s3a://bucket/ckpt/abc")
    assert ensure_checkpoint_dir(session) == "s3a://bucket/ckpt/abc"
    assert session.conf.get("spark.checkpoint.dir") == "s3a://bucket/ckpt/abc"


def test_local_session_gets_a_private_folder():
    session = _Session("local[2]")
    path = ensure_checkpoint_dir(session)
    assert path and session.conf.get("spark.checkpoint.dir") == path
