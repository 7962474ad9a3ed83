"""Edge cases in feed page parsing. All XML is synthetic, and much of it is deliberately malformed."""

from datetime import UTC, date, datetime
from decimal import Decimal
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, struct

from hourbridge.feeds.completeness import explode_page_offsets
from hourbridge.feeds.pages import check_fetches, parse_fetches
from hourbridge.plans.ingest.history import entry_version_history
from hourbridge.plans.ingest.quality import (
    feed_completeness,
    feed_field_profile,
    pages_to_refetch,
    quarantine_feed_rejects,
)
from hourbridge.plans.ingest.scans import (
    explode_xml_pages,
    extract_custom_fields,
    scan_issues,
    scan_time_entries,
    scan_users,
)
from hourbridge.sources.tables import Tables
from tests.builders import (
    RUN_DATE,
    body,
    entry,
    entry_xml,
    fetch,
    issue,
    issue_xml,
    pages,
    user,
    user_xml,
    write_tables,
)
from tests.support import index_by_key, records


def build_custom_fields_xml(*fields):
    elements = "".join(
        f'<custom_field id="{key}" name="n{key}">{value}</custom_field>'
        for key, value in fields
    )
    return f"<custom_fields>{elements}</custom_fields>"


def test_invalid_bodies_yield_no_records_and_are_quarantined_once(spark, tmp_path):
    valid_body = body([user_xml(user(1))])
    expected = {
        None: "no_body",
        "": "no_body",
        " ": "malformed",
        valid_body[:-3]: "malformed",
        valid_body + "junk": "malformed",
        valid_body + valid_body: "malformed",
        valid_body.replace("First", "a & b"): "malformed",
        valid_body.replace("First", "\x00"): "malformed",
        '<!DOCTYPE p [<!ENTITY x SYSTEM "file:///made/up">]><p total_count="1">&x;</p>': "malformed",
        valid_body.replace("login", "unbound:login"): "malformed",
        "<errors><error>Slow down</error></errors>": "no_count",
        **{
            body([], total): "no_count"
            for total in ("", "-1", "1 ", "1.0", "٣", "1" * 19)
        },
    }
    fetches = [
        fetch("users", text, listing=listing_id)
        for listing_id, text in enumerate(expected)
    ]
    data = write_tables(tmp_path, feed_pages=fetches + fetches)

    assert explode_xml_pages(spark, data).isEmpty()
    reasons = index_by_key(
        quarantine_feed_rejects(spark, data, tmp_path / "out"),
        "fetch_id",
        "reason",
        "position",
    )
    assert reasons == {row["fetch_id"]: (expected[row["body"]], -1) for row in fetches}
    problems = index_by_key(
        check_fetches(Tables(spark, data).feed_pages.distinct()), "fetch_id", "problem"
    )
    assert problems == {row["fetch_id"]: expected[row["body"]] for row in fetches}
    assert (tmp_path / "out/quarantine.parquet/run_date=2024-02-01/feed=users").is_dir()


def test_explodes_every_root_child_of_latest_valid_fetch(spark, tmp_path):
    children = "<a><id>7</id><id>8</id></a> text <!-- c --><b/><a><id> 9</id></a><c><x><id>5</id></x></c><d><id>007</id></d>"
    first, latest_valid, failed = (
        fetch("other", text) for text in (body(["<a/>"]), body([children], 5), "<cut")
    )
    data = write_tables(
        tmp_path, feed_pages=[failed, latest_valid, first, latest_valid]
    )

    actual = index_by_key(
        explode_xml_pages(spark, data), "position", "record_id", "fetch_id"
    )
    assert actual == {
        position: (key, latest_valid["fetch_id"])
        for position, key in enumerate([7, 0, None, 0, 7])
    }


def test_text_is_preserved_and_latest_record_replaces_all_fields(spark, tmp_path):
    record_xml = "<u><id>1</id><login> a&amp;b&#13;\n</login><login>2</login><mail><![CDATA[<Ё>]]>x<b>y</b>z</mail></u>"
    page_xml = '<?xml version="1.0" encoding="windows-1251"?>' + body([record_xml])
    data = write_tables(
        tmp_path,
        feed_pages=[
            fetch("users", page_xml, listing=2),
            *pages("users", [user_xml(user(1))]),
        ],
    )

    assert records(scan_users(spark, data)) == [
        dict(
            run_date=RUN_DATE,
            id=1,
            login=" a&b\r\n",
            firstname="",
            lastname="",
            mail="<Ё>xyz",
        )
    ]


def test_entry_fields_are_validated_strictly(spark, tmp_path):
    invalid_values = {
        "hours": [
            "",
            "1,5",
            " 1",
            "1\n",
            "1e2",
            "+1",
            ".5",
            "5.",
            "٣",
            "99999999.99995",
        ],
        "issue_id": ["-1", "1.0", "1" * 19],
        "spent_on": [
            "2023-02-29",
            "2023-1-05",
            "2023-01",
            "0000-01-01",
            "2023-01-05T00:00:00Z",
        ],
        "updated_on": [
            "2024-01-15T10:00:00",
            "2024-01-15T24:00:00Z",
            "2024-01-15T10:00:00.5Z",
            "2024-01-15T10:00:00+0300",
        ],
    }
    cases = dict(
        enumerate(
            ((name, text) for name, texts in invalid_values.items() for text in texts),
            start=10,
        )
    )
    base_entries = [
        entry(
            1,
            "",
            hours="-0.00005",
            created_on="2024-01-01T01:30:00+03:00",
            spent_on="2024-02-29",
        ),
        entry(2, hours="0" * 45 + "2." + "6" * 45),
        entry(2, user_id="x", hours="later, but rejected"),
    ]
    rows = base_entries + [
        entry(key) | {name: text} for key, (name, text) in cases.items()
    ]
    data = write_tables(
        tmp_path, feed_pages=pages("time_entries", list(map(entry_xml, rows)))
    )

    scanned = index_by_key(scan_time_entries(spark, data), "id")
    assert {key: row["hours"] for key, row in scanned.items()} == {
        1: Decimal("-0.0001"),
        2: Decimal("2.6667"),
    }
    assert (scanned[1]["issue_id"], scanned[1]["created_on"]) == (
        0,
        datetime(2023, 12, 31, 22, 30, tzinfo=UTC),
    )
    assert index_by_key(
        quarantine_feed_rejects(spark, data), "record_id", "reason", "raw_value"
    ) == cases | {2: ("user_id", "x")}


def test_issues_without_a_work_order_are_skipped_not_rejected(spark, tmp_path):
    issues = [
        issue(1, 0, ""),
        issue(2, "", "bad"),
        issue(3, -4),
        issue("n/a", ""),
        issue(4, "four"),
        issue(5, 1, "1 sp"),
    ]
    duplicate_fields = build_custom_fields_xml(
        (9, "<value>0.5</value>"),
        ("x", ""),
        (5, "<value>3</value>"),
        ("05", "<value>4</value>"),
    )
    blank_first_fields = build_custom_fields_xml((5, ""), (5, "<value>4</value>"))
    edge_case_xml = [
        f"<issue><id>6</id>{duplicate_fields}</issue>",
        f"<issue><id>7</id>{blank_first_fields}</issue>",
        "<issue><id>8</id></issue>",
    ]
    data = write_tables(
        tmp_path, feed_pages=pages("issues", [*map(issue_xml, issues), *edge_case_xml])
    )

    assert index_by_key(
        scan_issues(spark, data), "id", "work_order_id", "story_points"
    ) == {1: (0, 0), 6: (3, 0.5)}
    assert index_by_key(
        quarantine_feed_rejects(spark, data), "record_id", "reason"
    ) == {4: "work_order_id", 5: "story_points"}
    fields = extract_custom_fields(spark, data).filter("issue_id = 6")
    assert index_by_key(
        fields, "field_id", "field_name", "field_value", "occurrences"
    ) == {9: ("n9", "0.5", 1), 5: ("n5", "3", 2)}


def test_listing_is_complete_when_page_and_id_counts_match_total(spark, tmp_path):
    def build_users(size):
        return [user_xml(user(key)) for key in range(1, size + 1)]

    listings = [
        pages("users", build_users(size), listing=size) for size in (0, 99, 100, 101)
    ]
    listings += [
        [fetch("users", body([], 100), offset=100, listing=100)],
        pages("users", build_users(150), listing=1)[1:],
        [
            *pages("users", build_users(250), listing=2)[::2],
            fetch("users", body([]), offset=150, listing=2),
        ],
        pages("users", build_users(2) + build_users(1), listing=3),
        pages("users", build_users(1), listing=4, total=10**17),
        pages("issues", []),
    ]
    data = write_tables(
        tmp_path, feed_pages=[page for listing in listings for page in listing]
    )
    audit = feed_completeness(spark, data)

    audit_columns = "expected_pages", "missing_pages", "distinct_ids", "complete"
    assert index_by_key(
        audit.filter("feed = 'users'"), "listing_id", *audit_columns
    ) == {
        0: (1, 0, 0, True),
        99: (1, 0, 99, True),
        100: (1, 0, 100, True),
        101: (2, 0, 101, True),
        1: (None, None, 50, False),
        2: (3, 1, 150, False),
        3: (1, 0, 2, False),
        4: (10**15, 10**15 - 1, 1, False),
    }
    assert index_by_key(
        audit.select("feed", "feed_complete").distinct(), "feed", "feed_complete"
    ) == {"users": False, "issues": True}


def test_pages_to_refetch_lists_expected_pages_without_a_valid_body(spark, tmp_path):
    long_listing = [
        fetch("users", body([], 2_500_001)),
        fetch("users", body([]), 100),
        fetch("users", "", 200),
    ]
    others = [
        fetch("issues", None),
        fetch("issues", "<cut"),
        fetch("issues", body([]), 100),
        fetch("users", "", 50),
    ]
    missing_ranges = pages_to_refetch(
        spark, write_tables(tmp_path, feed_pages=long_listing + others + others)
    )

    assert index_by_key(
        missing_ranges, "first_offset", "last_offset", "failed_fetches"
    ) == {0: (0, 2), 200: (2_500_000, 1)}


def test_large_totals_yield_compact_refetch_ranges_and_all_page_offsets(
    spark, tmp_path
):
    landed = [
        fetch("users", body([], 10**18 - 1)),
        fetch("users", body([]), 300),
        *pages("issues", []),
    ]
    totals = spark.createDataFrame(
        [(2_500_001,), (100,), (None,)], "total_count bigint"
    )

    missing_ranges = pages_to_refetch(spark, write_tables(tmp_path, feed_pages=landed))
    requests = explode_page_offsets(totals)

    assert index_by_key(missing_ranges, "first_offset", "last_offset") == {
        100: 200,
        400: 10**18 - 100,
    }
    assert sorted(index_by_key(requests, "page_offset")) == list(
        range(100, 2_500_001, 100)
    )


def test_namespaced_tags_are_matched_by_literal_name(spark, tmp_path):
    prefixed = '<user xmlns:p="urn:y"><p:id>5</p:id><id>8</id><login>u8</login></user>'
    text = f'<users xmlns="urn:x" total_count="2">{user_xml(user(7))}{prefixed}</users>'

    users = scan_users(spark, write_tables(tmp_path, feed_pages=[fetch("users", text)]))

    assert index_by_key(users, "id", "login") == {7: "u7", 8: "u8"}


def test_field_profile_counts_first_occurrences_and_flags_new_fields(spark, tmp_path):
    earlier = pages("users", ["<u><id>1</id></u>"], run=date(2024, 1, 1))
    later = pages(
        "users", ['<u><id/><id x="1">2</id><Id> </Id><team name=""/></u>', "<u/>"]
    )
    profile = feed_field_profile(
        spark, write_tables(tmp_path, feed_pages=earlier + later)
    ).filter(f"run_date = '{RUN_DATE}'")

    assert index_by_key(profile, "field", "present", "absent", "blank", "is_new") == {
        "id": (1, 1, 1, False),
        "Id": (1, 1, 0, True),
        "team": (1, 1, 0, True),
        "team.name": (1, 1, 1, True),
    }


def test_version_spans_gaps_and_reverted_value_starts_new_version(spark, tmp_path):
    hours_by_day = {1: "2", 2: None, 3: "2.0", 4: "3", 5: "2"}
    runs = [
        pages(
            "time_entries",
            [entry_xml(entry(1, hours=text))] if text else [],
            date(2024, 1, day),
        )
        for day, text in hours_by_day.items()
    ]
    history = entry_version_history(
        spark, write_tables(tmp_path, feed_pages=[run[0] for run in runs])
    )

    periods = history.selectExpr(
        "version",
        "day(valid_from) AS first",
        "day(last_seen) AS last",
        "day(valid_to) AS next",
    )
    assert index_by_key(periods, "version", "first", "last", "next") == {
        1: (1, 3, 4),
        2: (4, 4, 5),
        3: (5, 5, None),
    }


@pytest.mark.parametrize(
    "read", [check_fetches, partial(parse_fetches, picks=[])], ids=["checked", "parsed"]
)
def test_arrow_batches_of_pages_are_limited_to_a_few_megabytes(
    spark, monkeypatch, read
):
    @arrow_udf("bigint")
    def batch_bytes(bodies: pa.Array) -> pa.Array:
        return pa.array([bodies.nbytes] * len(bodies))

    monkeypatch.setattr("hourbridge.operators.sizing.SMALL_BYTES_PER_CORE", 1)
    monkeypatch.setattr(
        "hourbridge.feeds.pages.parse_page",
        lambda picks: struct(batch_bytes("body").alias("held")),
    )
    landed = (
        spark.newSession()
        .range(800, numPartitions=1)
        .selectExpr("id", "lpad(id, 35000, ' ') AS body")
    )

    batch_sizes = index_by_key(read(landed).drop("body"), "id", "held")

    assert len(batch_sizes) == 800 and max(batch_sizes.values()) < 9 * 2**20
