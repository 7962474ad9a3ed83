"""Archive full records in a VARIANT column, so any field can be queried later without the XML or Python.

Each element is stored as an object with its text under ``#text``, each attribute under ``@name``, and its children
in one array per tag. For example, ``record:user[0]['@name']`` selects a time entry's user name in plain Spark SQL.
See `hourbridge.feeds.xml_reader.FieldPath` for the field path syntax.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    create_map,
    explode,
    flatten,
    get,
    isnotnull,
    lit,
    parse_json,
    struct,
    variant_get,
    when,
)

from hourbridge.feeds.pages import (
    PAGE_KEY,
    counted_fetches,
    explode_records,
    filter_by_feeds,
)
from hourbridge.feeds.records import typed, validate_records
from hourbridge.feeds.specs import ID_FIELD, FeedSpec
from hourbridge.feeds.xml_reader import (
    FieldPath,
    ColumnExtractor,
    make_batch_reader,
    record_as_json,
)
from hourbridge.functions import expand_struct_once
from hourbridge.functions.strict import to_id

ARCHIVE_SCHEMA = """
    run_date date, feed string, listing_id bigint, page_offset bigint, fetch_id bigint, position int,
    record_id bigint, record variant, problem string, total_count bigint"""
PAGE_METADATA_COLUMNS = ("problem", "total_count")
CUSTOM_FIELDS_SCHEMA = "array<struct<custom_field: array<struct<`@id`: string, value: array<struct<`#text`: string>>>>>>"


def build_archive(pages: DataFrame) -> DataFrame:
    """Return one `ARCHIVE_SCHEMA` row per record, valid or not, in each page's latest parseable fetch.

    Empty pages and unparseable fetches produce a row with a null position, so the feed can still be audited.
    """
    records = explode_records(
        counted_fetches(
            pages, [ColumnExtractor("whole", make_batch_reader(record_as_json))]
        )
    )
    variant_col = parse_json("record.whole").alias("record")
    return records.select(
        *PAGE_KEY,
        "fetch_id",
        "position",
        typed(ID_FIELD).alias("record_id"),
        variant_col,
        *PAGE_METADATA_COLUMNS,
    )


def extract_field_text(field_path: str) -> Column:
    """Extract a field's raw text from the archived ``record``, or an empty string if it is missing."""
    path = FieldPath.of(field_path)
    if path.custom_field is None:
        key = f"@{path.attribute}" if path.attribute else "#text"
        text = variant_get("record", f"$['{path.tag}'][0]['{key}']", "string")
    else:
        groups = variant_get("record", "$.custom_fields", CUSTOM_FIELDS_SCHEMA)[
            "custom_field"
        ]
        matches = F.filter(
            flatten(array_compact(groups)),
            lambda field: to_id(field["@id"]) == path.custom_field,
        )
        text = get(get(matches, 0)["value"], 0)["#text"]
    return coalesce(text, lit(""))


def extract_listed_fields(
    archive: DataFrame, fields_by_feed: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Unpivot archived records into one ``field``/``value`` row per field requested for their feed."""
    value_map = lit(None).cast("map<string, string>")
    for feed, paths in fields_by_feed.items():
        feed_map = create_map(
            *(
                col
                for path in dict.fromkeys(paths)
                for col in (lit(path), extract_field_text(path))
            )
        )
        value_map = when(F.col("feed") == feed, feed_map).otherwise(value_map)
    metadata_columns = ["run_date", "feed", "fetch_id", "position", "record_id"]
    records = archive.filter(
        F.col("feed").isin(list(fields_by_feed)) & isnotnull("position")
    )
    return records.select(*metadata_columns, explode(value_map).alias("field", "value"))


def read_archived_records(archive: DataFrame, *specs: FeedSpec) -> DataFrame:
    """Rebuild the output of `hourbridge.feeds.records.read_records` for the given feeds using only the archive."""
    text_columns = (
        when(F.col("feed") == spec.name, extract_field_text(field.path)).alias(
            field.name
        )
        for spec in specs
        for field in spec.fields
    )
    record = when(
        isnotnull("position"),
        struct(extract_field_text(ID_FIELD.path).alias(ID_FIELD.name), *text_columns),
    ).alias("record")
    metadata_columns = [*PAGE_KEY, "fetch_id", *PAGE_METADATA_COLUMNS, "position"]
    return validate_records(
        filter_by_feeds(archive, *specs).select(
            *metadata_columns, expand_struct_once(struct(record))
        ),
        *specs,
    )
