"""A synthetic site with `dev` and `prod` environments, small enough to verify by hand."""

OLD_FILE_ID = "00000000-0000-4000-8000-00000000000a"
NEW_FILE_ID = "ffffffff-0000-4000-8000-00000000000b"

_SHARED_COLUMNS = {
    "articles_translations": "id articles_id languages_code articles_image user_updated",
    "cms_files": "id filename_download",
    "cms_users": "id email",
    "cms_settings": "id project_name",
}
_COLUMNS = {
    "dev": {
        **_SHARED_COLUMNS,
        "articles": "id slug status parent_id reading_time:integer subtitle user_created",
        "article_blocks": "id articles_id file_id user_created user_updated",
    },
    "prod": {
        **_SHARED_COLUMNS,
        "articles": "id slug status parent_id reading_time legacy_code user_created",
        "reader_comments": "id articles_id user_created user_updated",
    },
}
_POLICIES = {
    "narrow": ["cms_users", "cms_settings"],
    "wide": ["cms_users", "cms_settings", "cms_files"],
    "scrub": ["cms_users", "cms_settings", "cms_files"],
}


def _rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(["env", "id", *columns.split()], row)) for row in rows]


def build_small_site() -> dict[str, list]:
    """Return a fresh copy of each table's rows, which tests can safely mutate."""
    return {
        "articles": _rows(
            "slug status reading_time subtitle legacy_code user_created",
            ("dev", 1, "edited", "published", "4", "new", None, "dev-ann"),
            ("dev", 3, "added", "draft", "9", None, None, None),
            ("prod", 1, "original", "published", " 5 ", None, "L1", "prod-ann"),
            ("prod", 2, "live only", "published", "5 min", None, "L2", None),
        ),
        "articles_translations": _rows(
            "articles_id languages_code articles_image user_updated",
            ("dev", 1, 1, "en", NEW_FILE_ID.upper(), "dev-ann"),
            ("dev", 2, 3, "en", "none", None),
            ("prod", 1, 1, "en", OLD_FILE_ID, "prod-ann"),
        ),
        "article_blocks": _rows("articles_id file_id", ("dev", 1, 1, NEW_FILE_ID)),
        "reader_comments": _rows(
            "articles_id user_updated", ("prod", 1, 2, "prod-ann")
        ),
        "cms_files": _rows(
            "filename_download", ("dev", NEW_FILE_ID, "b"), ("prod", OLD_FILE_ID, "a")
        ),
        "cms_users": _rows(
            "email", ("dev", "dev-ann", "a@x"), ("prod", "prod-ann", "a@x")
        ),
        "cms_settings": _rows("project_name", ("dev", 1, "Draft"), ("prod", 1, "Live")),
        "db_columns": [
            (
                env,
                "public",
                table,
                name,
                position,
                data_type or "text",
                "YES",
                None,
                name == "id",
            )
            for env, tables in _COLUMNS.items()
            for table, columns in tables.items()
            for position, column in enumerate(columns.split())
            for name, _, data_type in [column.partition(":")]
        ],
        "protected_tables": [
            (policy, name) for policy in _POLICIES for name in _POLICIES[policy]
        ],
    }
