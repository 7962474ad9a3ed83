"""Issue hierarchy traversal. The mirror does not store parent links, so they are read from the latest run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hourbridge.feeds.pages import filter_latest_run
from hourbridge.feeds.records import get_latest_raw_records
from hourbridge.feeds.specs import ISSUES, WORK_ORDER_FIELD
from hourbridge.feeds.xml_reader import ColumnExtractor, child_attribute, custom_field
from hourbridge.functions.hours import TOTAL_HOURS_TYPE, zero_if_null
from hourbridge.functions.strict import to_id
from hourbridge.operators.forest import rollup_hierarchy
from hourbridge.operators.joins import skew_join
from hourbridge.plans.planning.tracking import with_actual_hours
from hourbridge.sources.storage import stage
from hourbridge.sources.tables import Tables


def get_latest_issue_links(pages: DataFrame) -> DataFrame:
    """Return id, parent and work_order_id for each issue in the latest run. Blank or invalid values become null."""
    extractors = ColumnExtractor(
        "parent", child_attribute("parent", "id")
    ), ColumnExtractor("work_order_id", custom_field(WORK_ORDER_FIELD))
    issues = get_latest_raw_records(filter_latest_run(pages, ISSUES), *extractors)
    return stage(
        issues.select(
            "id",
            *(to_id(extractor.name).alias(extractor.name) for extractor in extractors),
        )
    )


def inherit_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the nearest ancestor's work order for each issue without one, and report the issue's unposted hours."""
    tables = Tables(spark, data_dir)
    issues = get_latest_issue_links(tables.feed_pages)

    # Null out the parent of every issue with a work order, so the nearest such ancestor becomes the root.
    roots = rollup_hierarchy(
        issues.selectExpr(
            "id AS node", "IF(work_order_id IS NULL, parent, NULL) AS parent"
        )
    )
    root_orders = issues.filter("work_order_id IS NOT NULL").selectExpr(
        "id AS root", "work_order_id"
    )
    inherited_orders = skew_join(
        roots.filter("depth > 0"), root_orders, "root", spread_by="node"
    ).withColumnRenamed("node", "id")

    unposted_entries = tables.live_entries.filter("NOT posted")
    issues_without_order = with_actual_hours(
        issues.filter("work_order_id IS NULL").select("id"), unposted_entries
    )
    return issues_without_order.join(inherited_orders, "id", "left").select(
        col("id").alias("issue_id"),
        col("root").alias("ancestor_id"),
        "work_order_id",
        col("depth").cast("int").alias("distance"),
        zero_if_null("actual_hours").alias("unposted_hours"),
    )


def issue_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up issue counts, stored story points and live hours through subtasks of any depth."""
    tables = Tables(spark, data_dir)
    issues = get_latest_issue_links(tables.feed_pages).join(
        tables.issues.select("id", "story_points"), "id", "left"
    )
    nodes = with_actual_hours(issues, tables.live_entries).selectExpr(
        "id AS node",
        "parent",
        "1L AS tree_issues",
        "ifnull(story_points, 0) AS tree_points",
        "ifnull(actual_hours, 0) AS tree_hours",
    )
    return rollup_hierarchy(
        stage(nodes), ["tree_issues", "tree_points", "tree_hours"]
    ).selectExpr(
        "node AS issue_id",
        "root AS root_id",
        "int(depth) AS depth",
        "tree_issues",
        f"CAST(tree_points AS {TOTAL_HOURS_TYPE}) AS tree_points",
        f"CAST(tree_hours AS {TOTAL_HOURS_TYPE}) AS tree_hours",
    )
