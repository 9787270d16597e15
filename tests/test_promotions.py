"""Tests for the three promotion modes: resulting state, input validation and failure recovery."""

import re
from dataclasses import replace

import pytest

from envpromote.common.locations import Location
from envpromote.errors import RefusedError
from envpromote.operators.structure import SchemaChange
from envpromote.plans.audit import audit_promotion
from envpromote.plans.replace import replace_content
from envpromote.plans.transfers import reshape_table
from tests.support import to_multiset, state_of


class InjectedFailure(Exception):
    """A failure that is made up for the test."""


def raise_injected_failure(*_):
    raise InjectedFailure


@pytest.mark.parametrize("word", [None, "", "smart", "SMART "])
def test_replace_content_requires_exact_confirmation(workspace, fleet, word):
    with pytest.raises(RefusedError, match="confirmation"):
        replace_content(workspace, "dev", "prod", fleet.policies, word)
    assert not workspace.root.exists()


def test_replace_content_copies_source_and_preserves_protected_tables(workspace, fleet):
    dev, prod = map(state_of, workspace.read_pair("dev", "prod"))
    status = replace_content(workspace, "dev", "prod", fleet.policies, "SMART").status
    protected_tables = {name: prod[name] for name in fleet.policies.narrow}
    assert state_of(workspace.store.read("prod")) == dev | protected_tables
    assert all(
        "/exports/" in f
        for f in workspace.store.read("prod").rows["articles"].inputFiles()
    )
    assert [
        status[name] for name in ("users", "settings", "files", "working_refs")
    ] == [1] * 4

    backup = Location(workspace.spark, status["backup"])
    audit = audit_promotion(workspace, "prod", backup, fleet.policies.wide)
    assert audit.preservation.filter("not preserved").collect() == [
        ("cms_files", 1, 1, 1, 1, False)
    ]


def test_retry_after_post_publish_failure_does_not_republish(
    workspace, fleet, monkeypatch
):
    def run_promotion():
        return replace_content(
            workspace, "dev", "prod", fleet.policies, "SMART", "nightly"
        )

    original_publish = workspace.store.publish
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(
            workspace.store,
            "publish",
            lambda *args: raise_injected_failure(original_publish(*args)),
        )
        run_promotion()
    report = to_multiset(
        run_promotion().report, "table_name", "action", "rows_before", "rows_after"
    )
    assert ("reader_comments", "dropped", 1, 0) in report
    assert ("article_blocks", "created", 0, 1) in report
    assert workspace.store.read("prod").release == 1
