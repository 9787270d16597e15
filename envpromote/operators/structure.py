"""Apply schema changes to existing data without dropping rows or silently losing values."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, explode, lit, map_from_arrays, when
from pyspark.sql.types import DataType, StringType

from envpromote.common.frames import unpivot_columns
from envpromote.environment import ColumnSpec, TableSchema, Table
from envpromote.functions.columns import named
from envpromote.functions.conversions import CONVERSIONS, converted, is_rejected


@dataclass(frozen=True)
class SchemaChange:
    """The column changes needed to migrate one table's data to a new schema.

    `add` maps new columns to their Spark types, `convert` maps existing columns to their new
    catalog types, and `drop` lists the columns missing from the new schema.
    """

    add: Mapping[str, DataType] = field(default_factory=dict)
    convert: Mapping[str, str] = field(default_factory=dict)
    drop: tuple[str, ...] = ()


def classify_column_changes(source: TableSchema, target: TableSchema) -> dict[str, str]:
    """Classify the columns of both schemas as `added`, `kept` (target only), `retyped` or `same`."""
    old_types = {spec.name: spec.data_type for spec in target}
    changes = dict.fromkeys(old_types, "kept")
    for spec in source:
        if spec.name not in old_types:
            changes[spec.name] = "added"
        else:
            changes[spec.name] = (
                "same" if spec.data_type == old_types[spec.name] else "retyped"
            )
    return changes


def merge_structures(source: TableSchema, target: TableSchema) -> TableSchema:
    """Return the source columns followed by the target-only columns."""
    source_names = {spec.name for spec in source}
    return source + tuple(spec for spec in target if spec.name not in source_names)


def replace_rows(target: Table | None, source: Table) -> Table:
    """Replace the target's rows with the source's, filling target-only columns with null."""
    if target is None:
        return source
    rows = apply_change(
        source.rows, SchemaChange(add=plan_incoming_change(source, target).add)
    )
    return Table(rows, merge_structures(source.structure, target.structure))


def plan_schema_change(source: Table, target: Table) -> SchemaChange:
    """Plan the changes that migrate the target's rows to the source schema."""
    changes = classify_column_changes(source.structure, target.structure)
    new_types = {spec.name: spec.data_type for spec in source.structure}

    def should_convert(name: str) -> bool:
        """Return whether the column's stored values must be converted.

        Typed values are converted via string if the source stores text or another supported type.
        """
        if needs_conversion(target.rows, name, new_types[name]):
            return True
        target_type = target.rows.schema[name].dataType
        source_type = (
            source.rows.schema[name].dataType
            if name in source.rows.columns
            else target_type
        )
        return source_type != target_type and (
            new_types[name] in CONVERSIONS or isinstance(source_type, StringType)
        )

    return SchemaChange(
        add={
            name: source.rows.schema[name].dataType
            for name in source.declared_columns
            if changes[name] == "added"
        },
        convert={
            name: new_types[name]
            for name in target.declared_columns
            if changes[name] == "retyped" and should_convert(name)
        },
        drop=tuple(name for name in target.declared_columns if changes[name] == "kept"),
    )


def plan_incoming_change(incoming: Table, target: Table) -> SchemaChange:
    """Plan the changes that give incoming rows their declared types and all target columns.

    Key columns are never converted, since that could change or null a row's identifier.
    """
    rows = incoming.rows
    non_key_columns = set(incoming.declared_columns) - set(incoming.key)
    return SchemaChange(
        add={
            f.name: f.dataType for f in target.rows.schema if f.name not in rows.columns
        },
        convert={
            spec.name: spec.data_type
            for spec in incoming.structure
            if spec.name in non_key_columns
            and needs_conversion(rows, spec.name, spec.data_type)
        },
    )


def plan_type_conversions(rows: DataFrame, stored_df: DataFrame) -> SchemaChange:
    """Plan the conversions that string columns need to match the types in `stored_df`."""
    stored_types = {
        f.name: f.dataType.typeName()
        for f in stored_df.schema
        if f.name in rows.columns
    }
    return SchemaChange(
        convert={
            n: dtype
            for n, dtype in stored_types.items()
            if needs_conversion(rows, n, dtype)
        }
    )


def cast_to_stored_types(rows: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Cast the columns shared with `stored_df` to their stored types."""
    shared_fields = (f for f in stored_df.schema if f.name in rows.columns)
    return rows.withColumns(
        {f.name: named(f.name).cast(f.dataType.simpleString()) for f in shared_fields}
    )


def needs_conversion(rows: DataFrame, name: str, new_type: str) -> bool:
    """Return whether changing the column's type to `new_type` requires converting its values."""
    return new_type in CONVERSIONS and isinstance(
        rows.schema[name].dataType, StringType
    )


def apply_change(
    rows: DataFrame, change: SchemaChange, allow_drop: bool = False
) -> DataFrame:
    """Apply a schema change in one projection. Columns are dropped only if `allow_drop` is set."""
    added_columns = {
        name: lit(None).cast(data_type) for name, data_type in change.add.items()
    }
    converted_columns = {
        name: converted(named(name), dtype) for name, dtype in change.convert.items()
    }
    migrated_df = rows.withColumns(added_columns | converted_columns)
    return migrated_df.drop(*change.drop) if allow_drop else migrated_df


def evolve_structure(
    schema: TableSchema, change: SchemaChange, allow_drop: bool = False
) -> TableSchema:
    """Return the table schema that matches the output of `apply_change`."""
    dropped_names = change.drop if allow_drop else ()
    existing_names = {spec.name for spec in schema}
    retained_specs = (
        replace(spec, data_type=change.convert.get(spec.name, spec.data_type))
        for spec in schema
        if spec.name not in dropped_names
    )
    added_specs = (
        ColumnSpec(name, data_type.simpleString())
        for name, data_type in change.add.items()
        if name not in existing_names
    )
    return (*retained_specs, *added_specs)


def count_rejected_values(change: SchemaChange) -> Column:
    """Count the values in each row that fail conversion and become null."""
    flags = (
        is_rejected(named(name), dtype).cast("int")
        for name, dtype in change.convert.items()
    )
    return sum(flags, lit(0))


def find_rejected_values(table: Table, change: SchemaChange) -> DataFrame:
    """Return the values that fail conversion and become null. `change` must include a conversion.

    The result has one row per value: `row_id`, `column_name`, the new `data_type` and `original`.
    """
    rejections_by_column = {
        name: [
            lit(dtype).alias("data_type"),
            when(is_rejected(named(name), dtype), named(name).cast("string")).alias(
                "original"
            ),
        ]
        for name, dtype in change.convert.items()
    }
    row_id = table.identity.cast("string").alias("row_id")
    unpivoted_df = table.rows.select(
        row_id, unpivot_columns("column_name", rejections_by_column)
    )
    return unpivoted_df.filter(col("original").isNotNull())


def column_fill(rows: DataFrame) -> DataFrame:
    """Return the `non_null` count for each `column_name`, along with the table's `row_count`."""
    non_null_counts = array(*(count(named(name)) for name in rows.columns))
    totals_df = rows.agg(count("*").alias("row_count"), non_null_counts.alias("counts"))
    counts_by_column = map_from_arrays(lit(rows.columns), "counts")
    return totals_df.select(
        "row_count", explode(counts_by_column).alias("column_name", "non_null")
    )
