"""Promotion impact analysis based on catalogs and archive listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from envpromote.common.scratch import materialize, create_scratch_dir
from envpromote.operators import catalog, dependencies, listings, pairs
from envpromote.sources.fleet_releases import open_fleet


def content_table_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables eligible for promotion, per environment and policy."""
    fleet = open_fleet(spark, data_dir)
    return catalog.list_content_tables(fleet.catalog, fleet.policies)


def archive_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables to import from each export's listing, in truncation order."""
    return listings.get_tables_to_import(open_fleet(spark, data_dir).listings)


def archive_target_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exported tables that are missing from the target or would be truncated by mistake."""
    fleet = open_fleet(spark, data_dir)
    return listings.check_target_tables(
        fleet.listings, fleet.runs, fleet.catalog, fleet.policies.wide
    )


def actor_column_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the content tables in each environment that record who created or updated a row."""
    fleet = open_fleet(spark, data_dir)
    return catalog.find_actor_column_tables(fleet.catalog, fleet.policies.scrub)


def policy_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the protection policies differ and which system tables no policy covers."""
    fleet = open_fleet(spark, data_dir)
    return catalog.compute_policy_coverage(fleet.catalog, fleet.policies)


def promotion_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how a full promotion and a replacement would affect each table, per environment pair."""
    fleet = open_fleet(spark, data_dir)
    pairs_df = pairs.get_promotion_pairs(fleet.runs, fleet.catalog)
    return pairs.build_promotion_plan(fleet.catalog, pairs_df, fleet.policies)


def lost_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the foreign keys on protected tables that a replacement would permanently drop."""
    fleet = open_fleet(spark, data_dir)
    return catalog.find_dropped_foreign_keys(fleet.catalog, fleet.policies.narrow)


def table_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each environment's tables topologically so parents load first, and detect cycles."""
    return dependencies.compute_load_order(open_fleet(spark, data_dir).catalog)


def cascade_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how far truncating each content table with CASCADE would propagate."""
    fleet = open_fleet(spark, data_dir)
    return dependencies.compute_cascade_reach(fleet.catalog, fleet.policies.wide)


def id_sequence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each exported table's id sequence is set, and save the tables that fail."""
    checked_df = materialize(
        listings.check_id_sequences(open_fleet(spark, data_dir).listings)
    )
    missing_df = checked_df.filter("sequence_missing").withColumn(
        "perhaps_lost", col("lost_lines") > 0
    )
    create_scratch_dir(spark, "missing_sequences").write(
        missing_df.drop("sequence_missing")
    )
    return checked_df
