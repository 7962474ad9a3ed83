"""Clustering of related accounts and employee records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, expr, format_string, lit

from hourbridge.functions.text import normalize_match_key
from hourbridge.operators.components import connected_components
from hourbridge.operators.joins import skew_join
from hourbridge.sources.storage import stage
from hourbridge.sources.tables import Tables


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts and employees that are transitively connected by email address, login or stored link.

    Large or mixed clusters reveal duplicate accounts, rehires and reassigned accounts.
    Members with the same address share one node, and members with the same login connect to a
    single representative, so the graph has at most two edges per member.
    """
    tables = Tables(spark, data_dir)
    users = _select_members(tables.tracker_users, "user", "id", "mail", "login")
    employees = _select_members(
        tables.employees, "employee", "employee_id", "email", "user_name"
    )
    members = stage(users.union(employees))

    members_with_login = members.filter("name IS NOT NULL")
    login_groups = members_with_login.groupBy("name").agg(
        F.min("node").alias("b"), expr("min(kind) != max(kind) AS both_kinds")
    )
    login_edges = skew_join(
        members_with_login,
        login_groups.filter("both_kinds"),
        "name",
        spread_by="member_id",
    )
    employee_nodes = members.filter("kind = 'employee'").selectExpr(
        "employee_id", "node AS b"
    )
    linked_users = members.filter("kind = 'user' AND employee_id != 0")
    link_edges = skew_join(
        linked_users, employee_nodes, "employee_id", spread_by="member_id"
    )
    components = connected_components(
        login_edges.selectExpr("node AS a", "b").union(
            link_edges.selectExpr("node AS a", "b")
        )
    )

    member_components = skew_join(
        members, components, "node", "left", spread_by="member_id"
    )
    assignments = stage(
        member_components.selectExpr(
            "kind", "member_id", "ifnull(component, node) AS cluster"
        )
    )
    cluster_stats = assignments.groupBy("cluster").agg(
        expr("min(member_id) FILTER (WHERE kind = 'user') AS first_user_id"),
        expr("min(member_id) FILTER (WHERE kind = 'employee') AS first_employee_id"),
        count("*").alias("members"),
    )
    return skew_join(assignments, cluster_stats, "cluster", spread_by="member_id").drop(
        "cluster"
    )


def _select_members(
    df: DataFrame, kind: str, key: str, email_col: str, login_col: str
) -> DataFrame:
    node = coalesce(
        concat(lit("address "), normalize_match_key(email_col)),
        format_string(f"{kind} %d", key),
    )
    return df.select(
        lit(kind).alias("kind"),
        col(key).alias("member_id"),
        node.alias("node"),
        normalize_match_key(login_col).alias("name"),
        "employee_id",
    )
