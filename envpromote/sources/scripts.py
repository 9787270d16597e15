"""Write and parse the SQL INSERT scripts used to transfer rows in a content replacement."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    array_position,
    col,
    concat,
    concat_ws,
    get,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StringType, StructType

from envpromote.common.frames import with_column_evaluated_once
from envpromote.common.locations import Location
from envpromote.functions import sql_text
from envpromote.functions.columns import any_of, bind_once, holds, named
from envpromote.model import ID, PUBLIC_SCHEMA
from envpromote.sources.statements import IDENTIFIER_PATTERN

# The fixed parts of `INSERT INTO public.table (names) VALUES (literals);`.
_VALUES_SEPARATOR = ") VALUES ("
_INSERT_SUFFIX = ");"

# Matches consecutive literals, then captures the remaining text as the final token.
_TOKEN_PATTERN = rf"(?s)\G(?:(?!\A), *+(?!\)))?({sql_text.LITERAL_PATTERN}(?=[,)])|.+)"


def _build_insert_prefix(table: str, schema: StructType) -> str:
    names = ", ".join(map(sql_text.identifier, schema.names))
    return f"INSERT INTO {PUBLIC_SCHEMA}.{sql_text.identifier(table)} ({names}"


def build_insert_statement(table: str, schema: StructType) -> Column:
    """Render each row as an INSERT statement for `table` with an explicit column list."""
    prefix = _build_insert_prefix(table, schema) + _VALUES_SEPARATOR
    values = (
        sql_text.to_literal(named(field.name), field.dataType) for field in schema
    )
    return concat(lit(prefix), concat_ws(", ", *values), lit(_INSERT_SUFFIX))


def write_script(folder: Location, table: str, df: DataFrame) -> None:
    """Write one newline-terminated INSERT per row to UTF-8 files. No statement spans two files."""
    df.select(build_insert_statement(table, df.schema)).write.text(folder.path)


def extract_leading_id(statement: Column) -> Column:
    """Extract the id as a string from an INSERT that lists it first, even if the rest is invalid."""
    pattern = rf"\AINSERT INTO [^(\n]++\({ID}(?:,[^)\n]*+)?\) VALUES \(({sql_text.LITERAL_PATTERN})[,)]"
    literal = nullif(regexp_extract(statement, pattern, 1), lit(""))
    return sql_text.from_literal(literal, StringType())


def parse_inserts(statements: DataFrame, table: str, schema: StructType) -> DataFrame:
    """Parse one table's statements, adding a typed `row` on success or a `problem` on failure.

    An INSERT may list its columns in any order. Omitted columns are null.
    """
    prefix = substring_index("text", _VALUES_SEPARATOR, 1)
    values_text = substr("text", length(prefix) + len(_VALUES_SEPARATOR) + 1)
    literals = [col("literals")[index] for index in range(len(schema))]
    values = (
        sql_text.from_literal(literal, field.dataType).alias(field.name)
        for literal, field in zip(literals, schema)
    )
    has_type_mismatch = any_of(
        col("row")[field.name].isNull() & (literal != sql_text.NULL)
        for literal, field in zip(literals, schema)
        if not isinstance(field.dataType, StringType)
    )
    last_token = try_element_at("tokens", lit(-1))
    column_count = array_max("places")
    derived_columns = {
        "places": _get_column_positions(prefix, table, schema),
        "tokens": regexp_extract_all(values_text, lit(_TOKEN_PATTERN), 1),
        "literals": transform("places", lambda position: get("tokens", position - 1)),
        "row": struct(*values),
        "problem": when(
            (column_count == 0) | ~holds(last_token.startswith(_INSERT_SUFFIX)),
            "unreadable",
        )
        .when(~holds(column_count == size("tokens") - 1), "wrong_columns")
        .when(has_type_mismatch, "wrong_type"),
    }
    parsed_df = statements
    for name, expr in derived_columns.items():
        parsed_df = with_column_evaluated_once(parsed_df, name, expr)
    row = when(col("problem").isNull(), col("row")).alias("row")
    return parsed_df.select(*statements.columns, row, "problem")


def _get_column_positions(prefix: Column, table: str, schema: StructType) -> Column:
    """Return each schema column's 1-based position in the INSERT column list, or 0 if absent.

    Returns null if the list contains a duplicate column or one that is not in the schema.
    """

    def find_positions(names: Column) -> Column:
        schema_names = lit(schema.names)
        positions = transform(
            schema_names, lambda name: array_position(names, name).cast("int")
        )
        return when(
            size(array_intersect(names, schema_names)) == size(names), positions
        )

    column_list = regexp_extract(
        prefix,
        rf"{IDENTIFIER_PATTERN} \(({IDENTIFIER_PATTERN}(?:, *{IDENTIFIER_PATTERN})*+)\z",
        1,
    )
    names = transform(
        regexp_extract_all(column_list, lit(IDENTIFIER_PATTERN), 0),
        sql_text.from_identifier,
    )
    schema_order = sequence(lit(1), lit(len(schema)))
    return when(prefix == _build_insert_prefix(table, schema), schema_order).otherwise(
        bind_once(names, find_positions)
    )
