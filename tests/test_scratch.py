from __future__ import annotations

from types import SimpleNamespace

import pytest

from vidmetrics.scratch import CHECKPOINT_DIR_KEY, get_scratch_dir


class StubSparkContext:
    def __init__(self, master: str, folder: str | None = None):
        self.master, self.folder = master, folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = f"{folder}/application"


def make_stub_session(context: StubSparkContext, configured_dir: str | None = None):
    return SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_DIR_KEY: configured_dir}
    )


def test_configured_checkpoint_dir_takes_precedence():
    cluster_session = make_stub_session(
        StubSparkContext("yarn", "hdfs://store/elsewhere"), "hdfs://store/shared"
    )
    assert (
        get_scratch_dir(cluster_session)
        == get_scratch_dir(cluster_session)
        == "hdfs://store/shared/application"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_scratch_dir(make_stub_session(StubSparkContext(master)))


def test_local_session_reuses_temp_dir():
    local_session = make_stub_session(StubSparkContext("local[2]"))
    assert get_scratch_dir(local_session) == get_scratch_dir(local_session)
