"""Tests for backup and restore."""

import re
import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from envpromote.environment import Environment
from envpromote.errors import ArchiveError
from envpromote.plans.backups import restore
from envpromote.sources.archives import Archive
from tests.support import state_of


@pytest.fixture
def backup(workspace):
    return workspace.back_up(workspace.store.read("prod"))


def test_backup_round_trips_after_relocation(workspace, backup, folder):
    assert re.search(r"/prod_full_backup_\d{8}_\d{6}$", backup.folder.path)
    shutil.copytree(backup.folder.path, (folder / "elsewhere").path)
    backup_copy = Archive.open(folder / "elsewhere")
    assert state_of(backup_copy.read()) == state_of(workspace.store.read("prod"))


def test_backups_in_quick_succession_use_unique_directories(workspace):
    settings = workspace.store.read("prod").only(["cms_settings"])
    assert len({workspace.back_up(settings).folder for _ in range(4)}) == 4


def test_backup_of_empty_environment_fails(workspace):
    with pytest.raises(ArchiveError, match="empty"):
        workspace.back_up(Environment("prod", {}))


def test_restore_is_idempotent(workspace, backup):
    dev, prod = workspace.read_pair("dev", "prod")
    original_state = state_of(prod)
    workspace.publish(prod, dev.tables, dropped=["reader_comments"])
    added_table_state = state_of(dev.only(["article_blocks"]))
    for _ in range(2):
        assert (
            state_of(restore(workspace, "prod", backup.folder))
            == original_state | added_table_state
        )
    assert (
        state_of(restore(workspace, "prod", backup.folder, drop_extra=True))
        == original_state
    )


def test_restore_rejects_incomplete_backup(workspace, folder, tmp_path):
    prod = workspace.store.read("prod")
    users = prod.tables["cms_users"]
    failing_table = users.with_rows(
        users.rows.filter(raise_error("made up for the test").isNull())
    )
    with pytest.raises(PySparkException):
        workspace.back_up(
            Environment("prod", {**prod.tables, "cms_users": failing_table})
        )
    [incomplete_backup] = tmp_path.glob("workspace/backups/*")
    with pytest.raises(ArchiveError, match="no finished archive"):
        restore(workspace, "prod", workspace.root / "backups" / incomplete_backup.name)


def test_restore_rejects_backup_with_corrupt_file(workspace, backup):
    next(Path(backup.folder.path).glob("articles/*.parquet")).write_bytes(b"")
    with pytest.raises(ArchiveError, match="articles"):
        restore(workspace, "prod", backup.folder)
    assert workspace.store.read("prod").release == 0


def test_restore_requires_backup_of_same_environment(workspace, fleet, backup, folder):
    export = workspace.export_data(workspace.store.read("dev"), fleet.policies)
    for invalid_location in (backup.folder, export.folder, folder / "missing"):
        with pytest.raises(ArchiveError):
            restore(workspace, "dev", invalid_location)
