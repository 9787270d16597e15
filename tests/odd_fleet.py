"""Generate a small, random, synthetic fleet in which nearly every value is an edge case.

Catalogs omit populated tables and columns, foreign keys reference arbitrary tables, timestamps
fall in a daylight-saving gap, and text values mimic the formats they are serialized in.
"""

import json
from collections.abc import Callable
from datetime import datetime
from random import Random

from pyspark.sql.types import StructType

from tests.support import ROW_SCHEMAS

ENVS = ["dev", "prod", "staging", "Dev", "a b/c", "zö-live"]
UUIDS = [f"{n:08x}-abcd-4000-8000-00000000000f" for n in range(0, 2**32, 2**29)]
UNREFERENCED_UUIDS = [uuid.replace("abcd", "eeee") for uuid in UUIDS[:4]]
OTHER_TABLES = [
    "FAQ",
    "faq",
    "Press Kit",
    "menü",
    "😀",
    "ｚ",
    "cms_roles",
    "cms_x",
    "cmsx",
]
DATA_TYPES = ["text", "text", "uuid", "integer", "date"]
DELETE_RULES = ["CASCADE", "SET NULL", "SET NULL", "RESTRICT", None]
TIMESTAMPS = [
    datetime(2024, 1, 1),
    datetime(2024, 3, 31, 2, 30, 15, 1),
    datetime(2024, 3, 31, 2, 30, 15, 2),
    datetime(2025, 6, 30, 23, 59, 59, 999999),
    datetime(2025, 7, 1),
    datetime(2025, 10, 26, 2, 30, 0, 500000),
]
TEXT_VALUES = [
    *(
        None,
        "",
        " ",
        "a",
        "A",
        "NULL",
        "'",
        "\\",
        "é",
        "é",
        "😀",
        "x" * 64,
        "x" * 65,
        "a\r\nb\r",
    ),
    "');\nINSERT INTO public.articles_translations (id) VALUES (99);\nINSERT -- it's",
]
IMAGE_REFERENCES = [
    *UUIDS,
    *(
        None,
        "",
        UUIDS[1].upper(),
        f"{{{UUIDS[2]}}}",
        UUIDS[3].replace("-", ""),
        f"{{{UUIDS[1]}",
    ),
    *(
        f"{UUIDS[1]}\n",
        f" {UUIDS[1]}",
        f"{UUIDS[1]}-",
        UUIDS[1][:-1],
        f"2000-{UUIDS[1][4:]}",
    ),
]
VALUES_BY_COLUMN = {
    "status": ["published", "published", "approved", "approved", "Approved", "draft"],
    "slug": [None, "a", "a", "A", "a ", "b"],
    "languages_code": [None, "en", "en", "EN", "de"],
    "articles_image": IMAGE_REFERENCES,
    "reading_time": [
        None,
        "",
        "5",
        " +07 ",
        "\t5",
        "5\n",
        str(2**31),
        str(-(2**31)),
        "１２",
    ],
    "publish_on": [
        None,
        "2024-02-29 ",
        "2025-02-29",
        "0000-01-01",
        "0001-01-01",
        "2025-1-1",
    ],
    "tags": [None, [], [None], ["a", None], [None, "a"], ["a", "b"], ["a,b"]],
    "email": [
        None,
        "",
        " ",
        "a@example.org",
        " A@example.org ",
        "é@example.org",
        "É@example.org",
    ],
    "storage": ["local"],
    "filename_download": ["a.png", ""],
    "project_name": ["site"],
    **dict.fromkeys(
        ["hero_image", "file_id", "avatar", "project_logo", "uploaded_by", "reviewer"],
        [None, UUIDS[1].upper(), *UUIDS],
    ),
    **dict.fromkeys(
        ["user_created", "user_updated"], [None, None, None, "", *UUIDS[:5]]
    ),
}
LOG_LINES = [
    *(
        None,
        "",
        "INSERT 0 1",
        "INSERT 0 1 ",
        "error: x",
        "ERROR:",
        "DETAIL:",
        " DETAIL: x",
    ),
    'ERROR:  duplicate key value violates unique constraint "a_1" ERROR: again\t ',
    'warning: duplicate key value violates unique constraint "a',
    'ERROR: constraint "" then "b" 12 ١٢ "open\n3',
    "DETAIL:  Key (a, b)=(1)=(2\n) already exists.",
    "DETAIL:  Key ()=() already exists.\n",
    'pg_restore: processing data for table "public.a"',
    'pg_restore: processing data for table "ERROR: "x""',
    'pg_restore: processing data for table "public.a" ',
    'pg_restore: processing data for table "',
]


def generate_edge_case_fleet(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every fleet table, keyed by table name."""
    rng = Random(seed)
    schemas = {name: StructType.fromDDL(schema) for name, schema in ROW_SCHEMAS.items()}
    return {
        **{name: _rows(rng, schema) for name, schema in schemas.items()},
        "db_columns": _generate_catalog(rng, schemas),
        "protected_tables": _generate_policies(rng),
        "promotion_runs": [_generate_run(rng, run_id) for run_id in range(150)],
        "archive_toc": _generate_line_rows(
            rng, lambda: {"line": _generate_listing_line(rng)}
        ),
        "import_log": _generate_line_rows(
            rng,
            lambda: {
                "line": rng.choice(LOG_LINES),
                "logged_at": rng.choice(TIMESTAMPS),
            },
        ),
        "delete_rules": [
            (env, table, column, rng.choice(DELETE_RULES))
            for env in ENVS
            for table, schema in schemas.items()
            for column in schema.names[2:]
            if rng.random() < 0.9
        ],
    }


def _rows(rng: Random, schema: StructType) -> list[dict]:
    values_by_type = {"string": TEXT_VALUES, "timestamp_ntz": [None, *TIMESTAMPS]}

    def generate_value(name: str) -> object:
        numbers = [None, *range(-1, 12)]
        candidates = VALUES_BY_COLUMN.get(name) or values_by_type.get(
            schema[name].dataType.simpleString(), numbers
        )
        return rng.choice(candidates)

    has_uuids = schema["id"].dataType.simpleString() == "string"
    ids = [*UUIDS, *UNREFERENCED_UUIDS] if has_uuids else range(-1, 30)
    columns = [name for name in schema.names if name not in ("id", "env")]
    base_rows = [
        {"id": key, **{name: generate_value(name) for name in columns}} for key in ids
    ]
    rows = []
    for env in [*ENVS, "uncatalogued"]:
        # Environments other than dev and prod may also be empty, or exact copies of one another.
        edge_case_rates = [] if env in ("dev", "prod") else [(0, 0), (1, 0), (0.3, 0.5)]
        sample_rate, edit_rate = rng.choice([(0.7, 0.5), *edge_case_rates])
        for row in base_rows:
            edited_columns = rng.sample(columns, 2) if rng.random() < edit_rate else []
            if rng.random() < sample_rate:
                rows.append(
                    row
                    | {"env": env}
                    | {name: generate_value(name) for name in edited_columns}
                )
    return rows


def _generate_catalog(rng: Random, schemas: dict[str, StructType]) -> list[dict]:
    columns = {
        name: [*schema.names[2:], "unstored"] for name, schema in schemas.items()
    }
    columns |= dict.fromkeys(OTHER_TABLES, ["a", "user_created", "user_updated"])

    def generate_column(name: str) -> dict:
        default_ref = (
            "cms_users"
            if name.startswith("user_")
            else "articles" if "_id" in name else None
        )
        return {
            "column_name": name,
            "ordinal_position": rng.randrange(5),
            "data_type": "text" if name == "id" else rng.choice(DATA_TYPES),
            "is_nullable": rng.choice(["YES"] * 9 + ["NO"]),
            "column_default": rng.choice([None] * 9 + [""]),
            "is_primary": (name == "id") != (rng.random() < 0.03),
            "ref_table": rng.choice(
                [default_ref] * 6 + [None, "gone", rng.choice(list(columns))]
            ),
            "ref_column": rng.choice(["id"] * 5 + [None]),
            "on_delete": rng.choice(["CASCADE"] * 5 + [None]),
        }

    tables = [("audited", "audit", "articles")] + [
        (env, schema, table)
        for env in ENVS
        for table in columns
        for schema, probability in (("public", 0.75), ("audit", 0.15))
        if rng.random() < probability or (table, schema) == ("articles", "public")
    ]
    return [
        {
            "env": env,
            "table_schema": schema,
            "table_name": table,
            **generate_column(name),
        }
        for env, schema, table in tables
        for name in ["id", *(name for name in columns[table] if rng.random() < 0.85)]
    ]


def _generate_policies(rng: Random) -> list[dict]:
    optional_tables = [
        "cms_files",
        "cms_settings",
        "cms_roles",
        "cms_gone",
        "reader_comments",
        "faq",
    ]
    return [
        {"policy": policy, "table_name": name}
        for policy in ("narrow", "wide", "scrub", "custom")
        for name in ["cms_users", *rng.choices(optional_tables, k=4)]
    ]


def _generate_sparse_dict(rng: Random, **members: object) -> dict:
    sampled = {name: value for name, value in members.items() if rng.random() < 0.93}
    return {
        name: value if rng.random() < 0.93 else None for name, value in sampled.items()
    }


def _generate_field_identifiers(rng: Random) -> dict:
    collection = rng.choice(["articles", "FAQ", "faq", "cms_users"])
    return {"collection": collection, "field": rng.choice(["id", "slug", "a"])}


def _body(rng: Random, payload: dict) -> str | None:
    wrapped = json.dumps({"data": payload}, indent=rng.choice([None, 1]))
    non_object_data = rng.choice([None, False, "false", 0, [], json.dumps(payload)])
    edge_cases = [
        None,
        "",
        "null",
        "[1]",
        "<p>version: 4</p>",
        "a\nversion: 1",
        wrapped[:-1],
    ]
    edge_cases += [
        f" {wrapped}\n",
        f"{wrapped} x",
        f"{wrapped}]",
        wrapped.replace('"', "'"),
    ]
    edge_cases += [
        json.dumps(payload),
        *[json.dumps({"data": non_object_data, **payload})] * 4,
    ]
    return wrapped if rng.random() < 0.6 else rng.choice(edge_cases)


def _generate_snapshot(rng: Random) -> dict:
    def generate_field() -> dict | None:
        data_type = rng.choice(["text", "text", "uuid"])
        nullable = rng.random() < 0.8
        schema = _generate_sparse_dict(rng, data_type=data_type, is_nullable=nullable)
        return rng.choice(
            [
                _generate_sparse_dict(
                    rng, **_generate_field_identifiers(rng), schema=schema
                )
            ]
            * 9
            + [None, 7]
        )

    def generate_relation() -> dict:
        return _generate_sparse_dict(
            rng,
            **_generate_field_identifiers(rng),
            related_collection=rng.choice(OTHER_TABLES),
        )

    return _generate_sparse_dict(
        rng,
        version=1,
        platform=rng.choice(["7.1", 7, {"a": 1}]),
        vendor="postgres",
        fields=[generate_field() for _ in range(rng.randrange(12))],
        relations=[generate_relation() for _ in range(rng.randrange(8))],
    )


def _generate_diff(rng: Random) -> dict:
    def generate_change() -> dict:
        path = rng.choice([None, [], ["schema", "data_type"], ["meta"]])
        return _generate_sparse_dict(
            rng, kind=rng.choice("NDEd"), path=path, lhs={"a": 1}
        )

    def generate_entry() -> dict:
        changes = [generate_change() for _ in range(rng.randrange(3))]
        return _generate_sparse_dict(
            rng, **_generate_field_identifiers(rng), diff=changes
        )

    def generate_entries() -> list[dict]:
        return [generate_entry() for _ in range(rng.randrange(3))]

    diff = _generate_sparse_dict(
        rng,
        collections=generate_entries(),
        fields=generate_entries(),
        relations=generate_entries(),
    )
    return {
        "hash": "0",
        "diff": rng.choice([diff] * 9 + [None, False, "false", {"fields": {}}]),
    }


def _generate_run(rng: Random, run_id: int) -> dict:
    def sample_value(default: object, *edge_cases: object) -> object:
        return default if rng.random() < 0.9 else rng.choice([None, *edge_cases])

    return {
        "run_id": run_id,
        "started_at": rng.choice(TIMESTAMPS),
        "run_mode": rng.choice(
            ["schema", "full", "full", "full", "replace", "replace", "Full"]
        ),
        "source_env": sample_value(rng.choice(ENVS), "", "unknown", "audited"),
        "target_env": sample_value(rng.choice(ENVS), "", "uncatalogued", "audited"),
        "confirmation": sample_value("SMART", "smart"),
        "source_ping": sample_value(True, False),
        "target_ping": True,
        "source_access": 200,
        "target_access": sample_value(200, 403),
        "snapshot_status": sample_value(200, 0, 500),
        "snapshot_body": _body(rng, _generate_snapshot(rng)),
        "diff_status": sample_value(200, 204, 204, 400),
        "diff_body": _body(rng, _generate_diff(rng)),
        "apply_status": sample_value(204, 200, 500),
        "db_reachable": sample_value(True, False),
        "backup_bytes": rng.choice([None, -1, 0, 1, 1, 1]),
        "export_bytes": sample_value(10 ** rng.randrange(12), 0, -1),
        "import_exit": rng.choice([None, 0, 0, 0, 1, 124]),
        "import_seconds": sample_value(
            rng.uniform(1, 4000), 0.0, float("nan"), float("-inf")
        ),
    }


def _generate_listing_line(rng: Random) -> str | None:
    schema = rng.choice(["public", "public", "audit"])
    table = rng.choice([*OTHER_TABLES, "articles", "cms_users", ""])
    entry_type = rng.choice(["TABLE DATA"] * 5 + ["table data", "SEQUENCE SET"])
    entry = rng.choice([" ", "\t", " \t "]).join(
        ["1;", "0", "2", entry_type, schema, table]
    )
    return rng.choice(
        [entry, entry, f"\t {entry} cms", f";{entry}", f"; {entry}", None]
    )


def _generate_line_rows(
    rng: Random, generate_content: Callable[[], dict]
) -> list[dict]:
    lines = []
    for run_id in rng.sample(range(170), 40):
        for line_no in range(1, rng.randrange(30)):
            num_copies = rng.choice([0, 1, 1, 2])
            lines += [
                {"run_id": run_id, "line_no": line_no, **generate_content()}
            ] * num_copies
    return lines
