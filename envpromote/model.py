"""The content data model: tables, keys and foreign key relationships."""

ENV = "env"
ID = "id"
PUBLIC_SCHEMA = "public"

ARTICLES = "articles"
TRANSLATIONS = "articles_translations"
BLOCKS = "article_blocks"
COMMENTS = "reader_comments"
FILES = "cms_files"
USERS = "cms_users"
SETTINGS = "cms_settings"

SYSTEM_PREFIX = "cms_"
CONTENT_TABLES = (ARTICLES, TRANSLATIONS, BLOCKS, COMMENTS)
SYSTEM_TABLES = (FILES, USERS, SETTINGS)
ROW_TABLES = CONTENT_TABLES + SYSTEM_TABLES

# Audit columns that record who created and who last updated a row.
ACTOR_COLUMNS = ("user_created", "user_updated")

# Flags rows to be moved to quarantine when the table is written.
DELETED = "_deleted"

# Maps each foreign key column to the table it references, wherever that column appears.
REFERENCES = {
    "parent_id": ARTICLES,
    "articles_id": ARTICLES,
    "hero_image": FILES,
    "file_id": FILES,
    "avatar": FILES,
    "project_logo": FILES,
    "user_created": USERS,
    "user_updated": USERS,
    "reviewer": USERS,
    "uploaded_by": USERS,
}

# Free-text column expected to hold a file id; it has no foreign key constraint.
IMAGE_COLUMN = "articles_image"

# Unique keys other than the id, by table.
NATURAL_KEYS = {TRANSLATIONS: ("articles_id", "languages_code")}

# Article columns that exist only in the editing environment or only in the live environment.
EDITING_ONLY_COLUMNS = ("subtitle",)
LIVE_ONLY_COLUMNS = ("legacy_code",)

# Columns that differ between environments by design and do not indicate drift.
LOCAL_COLUMNS = ACTOR_COLUMNS + EDITING_ONLY_COLUMNS + LIVE_ONLY_COLUMNS

# Promotion modes.
SCHEMA_MODE = "schema"
FULL_MODE = "full"
REPLACE_MODE = "replace"

# Runs are ordered by start time; on a tie, the higher run id counts as later.
RUN_ORDER = ("started_at", "run_id")

# Confirmation word that an operator must enter before content is replaced.
CONFIRMATION_WORD = "SMART"

# Timeout for a script import, and the exit code returned when it is exceeded.
IMPORT_LIMIT_SECONDS = 1800
TIMEOUT_EXIT_CODE = 124

# HTTP success statuses returned by the CMS. For a diff request, 204 means no differences.
HTTP_OK = 200
HTTP_NO_CONTENT = 204
