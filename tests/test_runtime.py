"""Test that cluster sessions never fall back to local disk or in-memory storage."""

from types import SimpleNamespace

import pytest

from playledger.runtime import shared_folder, create_work_folder
from playledger.sources import files
from playledger.sources.jdbc import URL_SETTING, Database


def mock_cluster_session(settings):
    """Return a mock SparkSession on a cluster. Its addresses are test placeholders."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir_and_jdbc_url():
    session = mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared", URL_SETTING: "jdbc:example:games"}
    )
    assert (
        shared_folder(session)
        == session.sparkContext.getCheckpointDir()
        == "hdfs:///shared"
    )
    assert Database.for_session(session).url == "jdbc:example:games"


@pytest.mark.parametrize("needs_setting", [shared_folder, Database.for_session])
def test_cluster_raises_when_required_setting_is_missing(needs_setting):
    with pytest.raises(RuntimeError, match="[Ss]et spark"):
        needs_setting(mock_cluster_session({}))


def test_only_new_folders_are_marked_for_cleanup(spark, tmp_path):
    assert create_work_folder(spark).startswith(f"{shared_folder(spark)}/")
    with pytest.raises(FileExistsError):
        files.make_temp_folder(spark, str(tmp_path))
