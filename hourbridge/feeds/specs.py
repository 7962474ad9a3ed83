"""Record schemas for each feed: every column's XML path, type conversion and validation rules."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column

from hourbridge.feeds.xml_reader import FieldPath, Reader
from hourbridge.functions.strict import to_amount, to_day, to_id, to_instant

PAGE_SIZE = 100

# Ids of the tracker's custom fields that hold an issue's work order and story points.
WORK_ORDER_FIELD = 5
STORY_POINTS_FIELD = 9


@dataclass(frozen=True)
class Field:
    """A feed column, read from the `FieldPath` given by ``path``.

    ``convert`` casts the raw text, and the record is rejected if it returns null. ``if_empty``
    replaces empty text before conversion. A record whose text fully matches the ``skip_if`` regex
    is skipped rather than rejected.
    """

    name: str
    path: str
    convert: Callable[[Column], Column] | None = None
    if_empty: str | None = None
    skip_if: str | None = None

    @property
    def read(self) -> Reader:
        return FieldPath.of(self.path).reader()


@dataclass(frozen=True)
class FeedSpec:
    """Specification of a feed and its mirror table. Every record has an `ID_FIELD`, which is omitted from ``fields``.

    ``local_defaults`` maps columns that exist only in the mirror table to their defaults for new
    rows. ``request_filter`` holds the query parameters for tracker requests.
    """

    name: str
    table: str
    fields: tuple[Field, ...]
    local_defaults: Mapping[str, Any] = field(default_factory=dict)
    request_filter: Mapping[str, str] = field(default_factory=dict)

    @property
    def values(self) -> list[str]:
        """The feed's column names, excluding id."""
        return [column.name for column in self.fields]


ID_FIELD = Field("id", "id", to_id, if_empty="0")

USERS = FeedSpec(
    name="users",
    table="tracker_users",
    fields=tuple(
        Field(name, name) for name in ("login", "firstname", "lastname", "mail")
    ),
    local_defaults={"employee_id": 0},
)

ISSUES = FeedSpec(
    name="issues",
    table="issues",
    fields=(
        Field("work_order_id", f"cf_{WORK_ORDER_FIELD}", to_id, skip_if=r"(-\d+)?"),
        Field("story_points", f"cf_{STORY_POINTS_FIELD}", to_amount, if_empty="0"),
    ),
    request_filter={"status_id": "*", f"cf_{WORK_ORDER_FIELD}": ">=0"},
)

TIME_ENTRIES = FeedSpec(
    name="time_entries",
    table="time_entries",
    fields=(
        Field("issue_id", "issue.id", to_id, if_empty="0"),
        Field("user_id", "user.id", to_id, if_empty="0"),
        Field("user_name", "user.name"),
        Field("activity_id", "activity.id", to_id, if_empty="0"),
        Field("activity_name", "activity.name"),
        Field("hours", "hours", to_amount),
        Field("comments", "comments"),
        Field("spent_on", "spent_on", to_day),
        Field("created_on", "created_on", to_instant),
        Field("updated_on", "updated_on", to_instant),
    ),
    local_defaults={
        "deleted": False,
        "posted": False,
        "ledger_id": 0,
        "retracted": False,
    },
)

FEEDS = (USERS, ISSUES, TIME_ENTRIES)


def override_field_paths(field_paths: Mapping[str, str]) -> list[FeedSpec]:
    """Return `FEEDS` with the given columns' paths overridden, e.g. to read story_points from ``cf_15``."""
    if unknown_columns := field_paths.keys() - {
        name for spec in FEEDS for name in spec.values
    }:
        raise ValueError(f"no feed has the column {', '.join(sorted(unknown_columns))}")

    def override_path(column: Field) -> Field:
        return replace(column, path=field_paths.get(column.name, column.path))

    return [
        replace(spec, fields=tuple(map(override_path, spec.fields))) for spec in FEEDS
    ]
