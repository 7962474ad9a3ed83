"""Builders for synthetic test rows and XML pages. All names, addresses and keys are fictitious."""

from __future__ import annotations

import re
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from hourbridge.sources.tables import OPTIONAL_SCHEMAS, SCHEMAS

RUN_DATE = date(2024, 2, 1)
WORK_DAY = date(2024, 1, 15)
LOGGED_AT = datetime(2024, 1, 15, 10, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal": pa.decimal128(12, 4),
}
_serial = count(1)


def _to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    column_types = re.findall(r"(\w+) (\w+)", (SCHEMAS | OPTIONAL_SCHEMAS)[name])
    schema = pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in column_types)
    decimal_cols = [field.name for field in schema if pa.types.is_decimal(field.type)]
    typed_rows = [
        row
        | {
            column: Decimal(str(row[column]))
            for column in decimal_cols
            if row[column] is not None
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def append_table_file(folder: Path, name: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet file."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(name, rows), table_dir / "_incoming")
    (table_dir / "_incoming").rename(table_dir / f"part-{next(_serial):06}.parquet")


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write the given tables and return the folder path. Other tables are written empty, or omitted if optional."""
    for name in SCHEMAS | tables:
        append_table_file(folder, name, tables.get(name, []))
    return str(folder)


def read_table(folder: Path | str, name: str) -> list[dict]:
    table = pq.read_table(
        Path(folder) / f"{name}.parquet", coerce_int96_timestamp_unit="us"
    )
    normalized_fields = [
        (
            field.with_type(_ARROW_TYPES["timestamp"])
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(normalized_fields)).to_pylist()


def user(key, mail="", employee_id=0, **values) -> dict:
    return (
        dict(
            id=key,
            login=f"u{key}",
            firstname="First",
            lastname="Last",
            mail=mail,
            employee_id=employee_id,
        )
        | values
    )


def employee(key, email=None, user_name=None, dismissed=False) -> dict:
    return dict(employee_id=key, email=email, user_name=user_name, dismissed=dismissed)


def issue(key, work_order_id=1, story_points=1) -> dict:
    return dict(id=key, work_order_id=work_order_id, story_points=story_points)


def entry(key, issue_id=100, user_id=10, **values) -> dict:
    base = dict(
        id=key,
        issue_id=issue_id,
        user_id=user_id,
        user_name="First Last",
        activity_id=9,
        activity_name="Dev",
    )
    details = dict(
        hours=1,
        comments=f"c{key}",
        spent_on=WORK_DAY,
        created_on=LOGGED_AT,
        updated_on=LOGGED_AT,
    )
    return (
        base
        | details
        | dict(deleted=False, posted=False, ledger_id=0, retracted=False)
        | values
    )


def ledger_row(key, source_entry_id=None, **values) -> dict:
    defaults = dict(
        ledger_id=key,
        work_order_id=1,
        work_date=WORK_DAY,
        hours=1,
        who=None,
        notes=None,
    )
    return defaults | dict(source_entry_id=source_entry_id) | values


def work_order(key, planned_hours=None, progress_log="old") -> dict:
    return dict(
        work_order_id=key, planned_hours=planned_hours, progress_log=progress_log
    )


def run_listing(feed: str, listing_id: int, run=RUN_DATE) -> dict:
    return dict(listing_id=listing_id, run_date=run, feed=feed)


def note(day: str, old, new) -> str:
    return f"{day} Обновление планируемых часов. Было - {old} Стало {new}"


def _text(value) -> str:
    if isinstance(value, datetime):
        return f"{value:%Y-%m-%dT%H:%M:%SZ}"
    return escape("" if value is None else str(value), {'"': "&quot;", "\r": "&#13;"})


def _to_xml_elements(row: dict, *names: str) -> str:
    return "".join(f"<{name}>{_text(row[name])}</{name}>" for name in names)


def user_xml(row: dict) -> str:
    return f"<user>{_to_xml_elements(row, 'id', 'login', 'firstname', 'lastname', 'mail')}</user>"


def issue_xml(row: dict, parent=None) -> str:
    fields = "".join(
        f'<custom_field id="{field_id}" name="{name}"><value>{_text(row[name])}</value></custom_field>'
        for field_id, name in ((5, "work_order_id"), (9, "story_points"))
    )
    parent_xml = "" if parent is None else f'<parent id="{parent}"/>'
    return f"<issue>{_to_xml_elements(row, 'id')}{parent_xml}<custom_fields>{fields}</custom_fields></issue>"


def entry_xml(row: dict) -> str:
    references = "".join(
        f'<{tag} id="{_text(row[f"{tag}_id"])}" name="{_text(row[f"{tag}_name"])}"/>'
        for tag in ("user", "activity")
    )
    details = _to_xml_elements(
        row, "hours", "comments", "spent_on", "created_on", "updated_on"
    )
    return f'<time_entry>{_to_xml_elements(row, "id")}<issue id="{_text(row["issue_id"])}"/>{references}{details}</time_entry>'


def body(records: list[str], total=None) -> str:
    return f'<page total_count="{len(records) if total is None else total}">{"".join(records)}</page>'


def fetch(
    feed: str, response_body: str | None, offset=0, run=RUN_DATE, listing=1
) -> dict:
    """Build a fetched page row. Each call gets a higher fetch_id and a later fetched_at."""
    fetch_id = next(_serial)
    request = dict(
        fetch_id=fetch_id,
        run_date=run,
        feed=feed,
        listing_id=listing,
        page_offset=offset,
    )
    return request | dict(
        fetched_at=LOGGED_AT + timedelta(seconds=fetch_id), body=response_body
    )


def pages(
    feed: str, records: list[str], run=RUN_DATE, listing=1, total=None
) -> list[dict]:
    """Paginate a listing at 100 records per page. It is complete unless ``total`` overrides the record count."""
    total_count = len(records) if total is None else total
    offsets = range(0, max(len(records), 1), 100)
    return [
        fetch(
            feed,
            body(records[offset : offset + 100], total_count),
            offset,
            run,
            listing,
        )
        for offset in offsets
    ]
