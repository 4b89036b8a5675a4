"""Test that intermediate results are written to the shared folder configured on the session."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from casecurve.scratch import (
    SHARED_FOLDER_SETTING,
    materialize_with_count,
    get_shared_folder,
    staged,
)
from tests.support import assert_rows_equal


def mock_session_without_checkpoint_dir(master):
    return Mock(
        conf={}, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_results_are_materialized_in_configured_folder(spark):
    df, match_count = materialize_with_count(spark.range(5), "id > 2")
    assert match_count == 2
    assert_rows_equal(df, zip(range(5)))
    assert all(
        spark.conf.get(SHARED_FOLDER_SETTING) in file for file in df.inputFiles()
    )


def test_staging_cleans_up_only_its_own_folder(spark):
    shared_folder = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    (shared_folder / "foreign").touch()
    entries_before = set(shared_folder.iterdir())
    with staged(spark.range(2)) as df:
        assert df.count() == 2
        assert set(shared_folder.iterdir()) > entries_before
    assert set(shared_folder.iterdir()) == entries_before


def test_local_mode_falls_back_to_local_folder():
    session = mock_session_without_checkpoint_dir("local[2]")
    get_shared_folder(session)
    (folder,) = session.sparkContext.setCheckpointDir.call_args.args
    assert Path(folder).is_dir()


def test_cluster_does_not_fall_back_to_local_folder():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(mock_session_without_checkpoint_dir("yarn"))
