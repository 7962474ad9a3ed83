"""Linking accounts to employees by email address.

Employees are aggregated to one row per address before joining, so a shared address never
causes a many-to-many join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from hourbridge.functions.hours import total
from hourbridge.functions.text import normalize_match_key
from hourbridge.operators.joins import skew_join
from hourbridge.operators.spelling import fuzzy_join
from hourbridge.sources.storage import resolve_output_folder, stage
from hourbridge.sources.tables import Tables


def aggregate_employees_by_address(employees: DataFrame) -> DataFrame:
    """Return the count (``active_matches``) and highest id (``best_match``) of active employees per ``address``."""
    active_id = expr("IF(NOT dismissed, employee_id, NULL)")
    employees_with_address = employees.withColumn(
        "address", normalize_match_key("email")
    ).filter("address IS NOT NULL")
    return employees_with_address.groupBy("address").agg(
        count(active_id).alias("active_matches"), F.max(active_id).alias("best_match")
    )


def with_employee_matches(users: DataFrame, employees: DataFrame) -> DataFrame:
    """Add each user's normalized ``address`` and its `aggregate_employees_by_address` columns, null if unmatched."""
    users_with_address = users.withColumn("address", normalize_match_key("mail"))
    return skew_join(
        users_with_address,
        aggregate_employees_by_address(employees),
        "address",
        "left",
        spread_by="id",
    )


def link_users_to_employees(users: DataFrame, employees: DataFrame) -> DataFrame:
    """Link unlinked users where possible and return all users with ``newly_linked``. Existing links never change."""
    return (
        with_employee_matches(users, employees)
        .withColumn(
            "newly_linked", expr("employee_id = 0 AND ifnull(best_match, 0) != 0")
        )
        .withColumn("employee_id", expr("IF(newly_linked, best_match, employee_id)"))
        .selectExpr(*users.columns, "newly_linked")
    )


def link_identities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Link each unlinked account to the active employee with the same address, breaking ties by highest id."""
    tables = Tables(spark, data_dir)
    users = link_users_to_employees(tables.tracker_users, tables.employees)
    tables.store_marked(
        "tracker_users", resolve_output_folder(spark, out_dir), users, "newly_linked"
    )
    return users.select("id", "employee_id", "newly_linked")


def identity_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's link status and live hours. The sync never revalidates existing links."""
    tables = Tables(spark, data_dir)
    users = tables.tracker_users
    employee_lookup = tables.employees.select(
        "employee_id",
        expr("dismissed IS FALSE AS active"),
        normalize_match_key("email").alias("staff_address"),
    )
    hours_by_user = tables.live_entries.groupBy(col("user_id").alias("id")).agg(
        total("hours").alias("live_hours")
    )
    status_expr = """
        CASE WHEN employee_id != 0 THEN
                 CASE WHEN active IS NULL THEN 'unknown_employee'
                      WHEN NOT active THEN 'inactive_employee'
                      WHEN address = staff_address THEN 'ok'
                      ELSE 'address_differs' END
             WHEN address IS NULL THEN 'no_address'
             WHEN active_matches = 1 THEN 'linkable'
             WHEN active_matches > 1 THEN 'ambiguous'
             WHEN active_matches = 0 THEN 'only_inactive'
             ELSE 'no_match' END AS status"""
    user_matches = with_employee_matches(users, tables.employees)
    user_links = skew_join(
        user_matches,
        employee_lookup,
        "employee_id",
        "left",
        spread_by="id",
        keys_from=users,
    )
    return user_links.join(hours_by_user, "id", "left").selectExpr(
        "id",
        status_expr,
        "ifnull(active_matches, 0) AS active_matches",
        "ifnull(live_hours, 0) AS live_hours",
    )


def suggest_identity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest active employees for unlinked accounts by fuzzy matching addresses at edit distance 1 or 2."""
    tables = Tables(spark, data_dir)
    unlinked_users = with_employee_matches(
        tables.tracker_users.filter("employee_id = 0"), tables.employees
    )
    unmatched_users = stage(
        unlinked_users.filter("address IS NOT NULL AND best_match IS NULL").selectExpr(
            "id", "address AS text"
        )
    )
    active_addresses = stage(
        aggregate_employees_by_address(tables.employees)
        .filter("active_matches > 0")
        .withColumnRenamed("address", "known")
    )
    fuzzy_matches = fuzzy_join(
        unmatched_users.select("text").distinct(), active_addresses
    )
    suggestions = fuzzy_matches.groupBy("text").agg(
        expr("max_by(best_match, struct(-distance, best_match)) AS employee_id"),
        F.min("distance").alias("distance"),
        F.sum("active_matches").alias("candidates"),
    )
    return skew_join(unmatched_users, suggestions, "text", spread_by="id").drop("text")
