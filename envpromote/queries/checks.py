"""Validation checks on environments before and after a promotion."""

from pyspark.sql import DataFrame, SparkSession

from envpromote.common.frames import prepend_labels, select_tables, union_all
from envpromote.model import (
    ARTICLES,
    BLOCKS,
    ENV,
    FILES,
    FULL_MODE,
    REPLACE_MODE,
    SETTINGS,
    SYSTEM_TABLES,
    TRANSLATIONS,
    USERS,
)
from envpromote.operators import assets, hierarchy, integrity, summaries, validation
from envpromote.plans import trials
from envpromote.queries.defaults import DEV, PROD, create_sandbox_from_tables
from envpromote.sources.fleet_releases import open_fleet


def preflight_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every environment has its system tables and users, and that its keys are valid."""
    fleet = open_fleet(spark, data_dir, (ARTICLES, TRANSLATIONS, USERS))
    return validation.run_preflight_checks(
        fleet.tables(), fleet.catalog, fleet.policies
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per environment and table, distinguishing empty tables from missing ones."""
    fleet = open_fleet(spark, data_dir)
    return validation.get_row_counts(fleet.tables(), fleet.catalog)


def severity_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail environments with no users, warn on those with no settings, and identify a backup."""
    fleet = open_fleet(spark, data_dir, (USERS, SETTINGS))
    return validation.validate_environments(fleet.tables(), fleet.catalog, fleet.runs)


def working_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count translations with a valid image reference, under lenient matching and a strict cast."""
    tables = open_fleet(spark, data_dir, (TRANSLATIONS, FILES)).tables()
    return assets.count_valid_references(tables[TRANSLATIONS], tables[FILES], [ENV])


def reference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify images as null, malformed, dangling or working, per environment and language."""
    tables = open_fleet(spark, data_dir, (TRANSLATIONS, FILES)).tables()
    return assets.build_reference_report(
        tables[TRANSLATIONS], tables[FILES], [ENV], ["languages_code"]
    )


def preservation_proof(
    spark: SparkSession, data_dir: str, source: str = DEV, target: str = PROD
) -> DataFrame:
    """Check row by row whether a load preserves users, settings and files under each policy."""
    fleet, workspace = create_sandbox_from_tables(spark, data_dir, SYSTEM_TABLES)
    protected_by_policy = {
        "wide": fleet.policies.wide,
        "narrow": fleet.policies.narrow,
        "none": (),
    }
    return trials.verify_preservation(workspace, source, target, protected_by_policy)


def orphans_after_promotion(
    spark: SparkSession, data_dir: str, source: str = DEV, target: str = PROD
) -> DataFrame:
    """List the references that a full promotion or a replacement would leave orphaned."""
    fleet = open_fleet(spark, data_dir)
    source_tables = select_tables(
        fleet.rows_of(source), (ARTICLES, TRANSLATIONS, BLOCKS, FILES)
    )
    target_tables = fleet.rows_of(target)
    tables_by_mode = {
        FULL_MODE: trials.simulate_full_promotion(
            source_tables, target_tables, SYSTEM_TABLES
        ),
        REPLACE_MODE: trials.simulate_replacement(
            source_tables, target_tables, (USERS, SETTINGS)
        ),
    }
    return union_all(
        prepend_labels(integrity.orphans(tables_by_mode[mode]), run_mode=mode)
        for mode in tables_by_mode
    )


def status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users, settings, files, valid images and the backup for each promoted environment."""
    fleet = open_fleet(spark, data_dir, (TRANSLATIONS, *SYSTEM_TABLES))
    return validation.build_status_report(fleet.tables(), fleet.runs)


def table_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every table in every environment and identify exact copies."""
    return summaries.compute_fingerprints(open_fleet(spark, data_dir).tables())


def hierarchy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each article's parent chain reaches a root, with no missing parent or cycle."""
    return hierarchy.resolve_parent_chains(
        open_fleet(spark, data_dir).table(ARTICLES), "parent_id", [ENV]
    )
