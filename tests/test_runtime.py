"""Test configuration and the checks that reject node-local paths on a cluster."""

from unittest.mock import Mock

import pytest

from tallyhouse.config import DEFAULT_CONFIG, ElectionConfig
from tallyhouse.keys import Period
from tallyhouse.runtime import CHECKPOINT_SETTING, new_scratch_path, get_shared_folder
from tallyhouse.storage.folders import resolve_folder_uri


def mock_cluster_session(conf: dict[str, str]) -> Mock:
    session = Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "test")
    second_path = new_scratch_path(spark, "test")
    assert (
        first_path != second_path and spark.conf.get(CHECKPOINT_SETTING) in first_path
    )


def test_cluster_requires_checkpoint_setting():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(mock_cluster_session({}))
    session = mock_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared"})
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize(
    ("in_use", "changes"),
    [("hdfs://name-node/shared/app", False), ("file:/tmp/app", True)],
)
def test_session_setting_overrides_different_checkpoint_dir(in_use, changes):
    session = mock_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"})
    session.sparkContext.getCheckpointDir.return_value = in_use
    get_shared_folder(session)
    assert session.sparkContext.setCheckpointDir.called is changes


def test_cluster_paths_require_uri_scheme():
    assert (
        resolve_folder_uri(mock_cluster_session({}), "hdfs:///stores/main/")
        == "hdfs:///stores/main"
    )
    with pytest.raises(ValueError, match="scheme"):
        resolve_folder_uri(mock_cluster_session({}), "/stores/main")


def test_election_config_loads_from_file(tmp_path):
    (tmp_path / "calendar.json").write_text('{"years": [2030]}')
    config = ElectionConfig.from_file(str(tmp_path / "calendar.json"))
    assert (
        config.periods == [Period(2030, 1), Period(2030, 2)]
        and config.offices == DEFAULT_CONFIG.offices
    )


def test_election_config_rejects_unknown_offices():
    with pytest.raises(ValueError, match="Unknown offices"):
        ElectionConfig(offices=(1, 11))
