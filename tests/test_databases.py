"""Tests for JDBC promotions between two in-memory Derby databases embedded in the Spark JVM."""

from uuid import uuid4

import pytest
from envpromote.environment import TableAlteration, ColumnSpec, StoredTable
from envpromote.errors import ConflictError, RefusedError
from envpromote.plans.backups import restore
from envpromote.plans.replace import replace_content
from envpromote.plans.workspace import Workspace
from envpromote.policies import Policies
from envpromote.sources.databases import Database, DatabaseStore
from envpromote.sources.dialects import POSTGRESQL
from tests.support import state_of

POLICIES = Policies(
    dict.fromkeys(("narrow", "wide", "scrub"), frozenset({"cms_users"}))
)
USERS_DDL = 'CREATE TABLE "cms_users" ("id" varchar(36) PRIMARY KEY)'
SETUP_STATEMENTS = {
    "dev": [
        USERS_DDL,
        """CREATE TABLE "articles" (
            "id" bigint PRIMARY KEY, "minutes" integer, "subtitle" clob, "user_created" clob)""",
        'CREATE TABLE "article_blocks" ("id" integer PRIMARY KEY, "at" timestamp)',
        """INSERT INTO "articles" VALUES (-7, 4, 'new', 'dev-ann'), (900, 9, NULL, NULL)""",
        """INSERT INTO "article_blocks" VALUES (1, '2025-01-02 03:04:05.000006')""",
    ],
    "prod": [
        USERS_DDL,
        """CREATE TABLE "articles" (
            "id" bigint PRIMARY KEY, "minutes" clob, "legacy_code" clob, "user_created" clob)""",
        'CREATE TABLE "reader_comments" ("id" bigint PRIMARY KEY, "user_created" clob)',
        """INSERT INTO "cms_users" VALUES '0a', '80000000-0000-0000-0000-000000000000', 'zz'""",
        """INSERT INTO "articles" VALUES (1, ' 5', 'L1', '0a'), (2, '5 min', 'L2', NULL)""",
        """INSERT INTO "reader_comments" VALUES (1, '0a')""",
    ],
}


@pytest.fixture
def databases(spark):
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    db_by_env = {}
    for env, statements in SETUP_STATEMENTS.items():
        db_by_env[env] = Database(
            spark, f"jdbc:derby:memory:{uuid4().hex};create=true", connections=4
        )
        db_by_env[env].execute(statements)
    return db_by_env


@pytest.fixture
def workspace(folder, databases):
    return Workspace.over_databases(databases, folder)


def test_replace_content_applies_source_schema(workspace):
    dev, prod = map(state_of, workspace.read_pair("dev", "prod"))
    replace_content(workspace, "dev", "prod", POLICIES, "SMART")
    assert state_of(workspace.store.read("prod")) == dev | {
        "cms_users": prod["cms_users"]
    }


def test_restages_rows_duplicated_by_task_retry(workspace, monkeypatch):
    original_append = Database.append
    append_counts = iter([2, 1])

    def append_with_retry(database, table, rows):
        for _ in range(next(append_counts)):
            original_append(database, table, rows)

    monkeypatch.setattr(Database, "append", append_with_retry)
    dev, prod = workspace.read_pair("dev", "prod")
    published = workspace.publish(prod, dev.only(["article_blocks"]).tables)
    assert published.rows["article_blocks"].count() == 1


def test_publish_requires_all_staged_tables_and_is_idempotent(workspace, databases):
    store = workspace.store
    tables = workspace.store.read("dev").without(["cms_users"]).tables
    staged = {name: store.stage("prod", name, table) for name, table in tables.items()}
    databases["prod"].execute([f'DROP TABLE "{staged["articles"].location}"'])
    with pytest.raises(ConflictError):
        store.publish("prod", staged, (), after=0)

    del staged["articles"]
    for _ in range(2):
        store.publish("prod", staged, ["reader_comments"], after=0)
        assert store.read("prod").rows["article_blocks"].count() == 1


def test_rejects_unknown_or_unreachable_database(spark):
    store = DatabaseStore({"gone": Database(spark, "jdbc:nothing:here")})
    for env in ("gone", "unknown"):
        with pytest.raises(RefusedError):
            store.read(env)


def inject_write_before_publish(monkeypatch, workspace, database, statements):
    original_publish = workspace.store.publish

    def write_and_publish(*args):
        database.execute(statements)
        original_publish(*args)

    monkeypatch.setattr(workspace.store, "publish", write_and_publish)


def test_postgresql_alters_table_without_deleting_rows():
    old_columns = (ColumnSpec("n", "integer"), ColumnSpec("by", "uuid"))
    new_columns = (
        ColumnSpec("n", "bigint"),
        old_columns[1],
        ColumnSpec("note", "text"),
    )
    staged = StoredTable(new_columns, amendment=TableAlteration(cleared=("by",)))
    assert list(
        POSTGRESQL.amend("t", old_columns, StoredTable.from_json(staged.to_json()))
    ) == [
        'ALTER TABLE "t" ALTER COLUMN "n" TYPE bigint USING "n"::bigint',
        'ALTER TABLE "t" ADD COLUMN "note" text',
        'UPDATE "t" SET "by" = NULL WHERE "by" IS NOT NULL',
    ]
