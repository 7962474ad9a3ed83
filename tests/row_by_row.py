"""Naive row-by-row reference implementation of the sync, used to verify the Spark jobs."""

from __future__ import annotations

import re
from collections import defaultdict
from copy import deepcopy
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from xml.dom.minidom import parseString
from xml.parsers.expat import ExpatError

from hourbridge.plans.sync.run import STATE_TABLES
from hourbridge.sources.tables import KEYS, SCHEMAS, Tables
from tests.builders import note, read_table
from tests.support import assert_same_rows, index_by_key, records


def _get_child_elements(node, tag=None):
    return [
        child
        for child in node.childNodes
        if child.nodeType == child.ELEMENT_NODE and tag in (None, child.tagName)
    ]


def _text(node, tag, attribute=None):
    for child in _get_child_elements(node, tag):
        return (
            child.getAttribute(attribute)
            if attribute
            else "".join(part.data for part in child.childNodes)
        )
    return ""


def _validate_text(pattern, text):
    if not re.fullmatch(pattern, text, re.ASCII):
        raise ValueError(text)
    return text


def _parse_integer(text):
    return int(_validate_text(r"\d{1,18}", text or "0"))


def _parse_amount(text):
    value = Decimal(_validate_text(r"-?\d+(\.\d+)?", text)).quantize(
        Decimal("0.0001"), ROUND_HALF_UP
    )
    if abs(value) >= 10**8:
        raise ValueError(text)
    return value


def _parse_user(node):
    return {
        name: _text(node, name) for name in ("login", "firstname", "lastname", "mail")
    }


def _parse_issue(node):
    custom_fields = {}
    for field in node.getElementsByTagName("custom_field"):
        custom_fields.setdefault(field.getAttribute("id"), _text(field, "value"))
    return {
        "work_order_id": _parse_integer(custom_fields.get("5") or "none"),
        "story_points": _parse_amount(custom_fields.get("9") or "0"),
    }


def _parse_entry(node):
    row = {
        f"{tag}_id": _parse_integer(_text(node, tag, "id"))
        for tag in ("issue", "user", "activity")
    }
    row |= {f"{tag}_name": _text(node, tag, "name") for tag in ("user", "activity")}
    for tag in ("created_on", "updated_on"):
        row[tag] = datetime.fromisoformat(
            _validate_text(
                r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)", _text(node, tag)
            )
        )
    row["spent_on"] = date.fromisoformat(
        _validate_text(r"\d{4}-\d\d-\d\d", _text(node, "spent_on"))
    )
    return row | {
        "hours": _parse_amount(_text(node, "hours")),
        "comments": _text(node, "comments"),
    }


def _read_feed(fetches, parse_record):
    """Return the valid rows keyed by ID, all listed IDs, and whether the feed is complete."""
    listings = defaultdict(dict)
    for fetch in sorted(fetches, key=lambda fetch: fetch["fetch_id"]):
        pages_by_offset = listings[fetch["listing_id"]]
        try:
            root = parseString(fetch["body"] or "").documentElement
            pages_by_offset[fetch["page_offset"]] = _parse_integer(
                root.getAttribute("total_count") or "none"
            ), _get_child_elements(root)
        except (ExpatError, ValueError):
            continue

    rows = {}
    listed_ids = set()
    is_complete = bool(listings)
    for _, pages_by_offset in sorted(listings.items()):
        ids = set()
        for node in (
            node
            for offset in sorted(pages_by_offset)
            for node in pages_by_offset[offset][1]
        ):
            try:
                ids.add(key := _parse_integer(_text(node, "id")))
                rows[key] = {"id": key} | parse_record(node)
            except ValueError:
                continue
        is_complete &= (
            0 in pages_by_offset
            and pages_by_offset[0][0] == len(ids)
            and all(offset in pages_by_offset for offset in range(0, len(ids), 100))
        )
        listed_ids |= ids
    return rows, listed_ids, is_complete


class RowByRowSync:
    def __init__(self, tables: dict[str, list[dict]]) -> None:
        self.pages = tables["feed_pages"]
        self.tables = {
            name: {row[KEYS[name]]: row for row in deepcopy(rows)}
            for name, rows in tables.items()
        }

    def rows(self, table: str) -> list[dict]:
        return list(self.tables[table].values())

    def run(self, run_date: date) -> dict[str, tuple[str, int]]:
        """Apply one sync run and return each step's status and changed row count."""
        report = dict.fromkeys(("links", "tombstones", "postings"), ("skipped", 0))

        def upsert_feed(step, feed, table, parse_record, **defaults):
            fetches = [
                page
                for page in self.pages
                if (page["run_date"], page["feed"]) == (run_date, feed)
            ]
            rows, listed_ids, is_complete = _read_feed(fetches, parse_record)
            changed_count = sum(
                self._merge(self.tables[table], row, defaults) for row in rows.values()
            )
            report[step] = "ok" if is_complete else "failed", changed_count
            return listed_ids if is_complete else None

        if (
            upsert_feed("users", "users", "tracker_users", _parse_user, employee_id=0)
            is not None
        ):
            report["links"] = "ok", sum(map(self._link, self.rows("tracker_users")))
        upsert_feed("issues", "issues", "issues", _parse_issue)
        listed_ids = upsert_feed(
            "entries",
            "time_entries",
            "time_entries",
            _parse_entry,
            deleted=False,
            posted=False,
            ledger_id=0,
            retracted=False,
        )
        if listed_ids:
            missing_entries = [
                entry
                for entry in self.rows("time_entries")
                if not entry["deleted"] and entry["id"] not in listed_ids
            ]
            for entry in missing_entries:
                entry["deleted"] = True
            report |= {
                "tombstones": ("ok", len(missing_entries)),
                "postings": ("ok", self._post()),
            }
        elif listed_ids is not None:
            report["tombstones"] = "failed", 0
        report["retractions"] = "ok", sum(map(self._retract, self.rows("time_entries")))
        report["plans"] = "ok", sum(
            self._replan(order, run_date) for order in self.rows("work_orders")
        )
        return report

    @staticmethod
    def _merge(table, row, defaults):
        if row["id"] not in table:
            table[row["id"]] = row | defaults
            return True
        existing_row = table[row["id"]]
        changed_fields = {
            name: value
            for name, value in row.items()
            if value != ("" if existing_row[name] is None else existing_row[name])
        }
        existing_row.update(changed_fields)
        return bool(changed_fields)

    def _link(self, user):
        email = (user["mail"] or "").rstrip(" ").lower()
        if user["employee_id"] or not email:
            return False
        for employee in self.rows("employees"):
            if (
                employee["dismissed"] is False
                and (employee["email"] or "").rstrip(" ").lower() == email
            ):
                user["employee_id"] = max(user["employee_id"], employee["employee_id"])
        return user["employee_id"] != 0

    def _post(self):
        ledger = self.tables["work_ledger"]
        entries = self.tables["time_entries"]
        initial_max_id = max_id = max(
            row["ledger_id"] for row in [*ledger.values(), *entries.values()]
        )
        ledger_ids_by_entry = defaultdict(list)
        for row in ledger.values():
            ledger_ids_by_entry[row["source_entry_id"]].append(row["ledger_id"])
        for entry_id, entry in sorted(entries.items()):
            order = (
                self.tables["issues"].get(entry["issue_id"], {}).get("work_order_id")
            )
            if not (
                entry["deleted"]
                or entry["posted"]
                or ledger_ids_by_entry[entry_id]
                or order is None
            ):
                employee_id = (
                    self.tables["tracker_users"]
                    .get(entry["user_id"], {})
                    .get("employee_id")
                )
                ledger_ids_by_entry[entry_id].append(max_id := max_id + 1)
                ledger[max_id] = {
                    "ledger_id": max_id,
                    "work_order_id": order,
                    "work_date": entry["spent_on"],
                    "hours": entry["hours"],
                    "who": self.tables["employees"]
                    .get(employee_id, {})
                    .get("user_name"),
                    "notes": (
                        None
                        if entry["comments"] is None
                        else entry["comments"] + " Импортировано из трекера. "
                    ),
                    "source_entry_id": entry_id,
                }
            if (
                len(ledger_ids_by_entry[entry_id]) == 1
                and not entry["posted"]
                and not (entry["deleted"] and entry["retracted"])
            ):
                entry.update(posted=True, ledger_id=ledger_ids_by_entry[entry_id][0])
        return max_id - initial_max_id

    def _retract(self, entry):
        should_retract = (
            entry["deleted"]
            and not entry["retracted"]
            and entry["ledger_id"] > 0
            and entry["issue_id"] in self.tables["issues"]
        )
        if should_retract:
            self.tables["work_ledger"].pop(entry["ledger_id"], None)
            entry["retracted"] = True
        return should_retract

    def _replan(self, order, run_date):
        hours = 8 * sum(
            row["story_points"] or 0
            for row in self.rows("issues")
            if row["work_order_id"] == order["work_order_id"]
        )
        previous_hours = order["planned_hours"] or Decimal(0)
        if hours <= 0 or round(hours) == previous_hours:
            return False
        line = note(
            f"{run_date:%d.%m.%Y}", f"{previous_hours.normalize():f}", round(hours)
        )
        order.update(
            planned_hours=Decimal(round(hours)),
            progress_log=f"{line}\n\r{order['progress_log'] or ''}",
        )
        return True


def build_reference_model(data_dir) -> RowByRowSync:
    return RowByRowSync({name: read_table(data_dir, name) for name in SCHEMAS})


def assert_matches_replay(reports_df, state: Tables, data_dir) -> None:
    """Assert that reports and tables match an in-order replay of all runs, up to a one-to-one remapping of new ledger IDs."""
    model = build_reference_model(data_dir)
    initial_max_id = max(
        (
            row["ledger_id"]
            for name in ("work_ledger", "time_entries")
            for row in model.rows(name)
        ),
        default=0,
    )
    for run_date in sorted({page["run_date"] for page in model.pages}):
        assert index_by_key(
            reports_df.filter(reports_df.run_date == run_date),
            "step",
            "status",
            "changed_rows",
        ) == model.run(run_date)

    entry_id_by_ledger_id = index_by_key(
        state.time_entries.filter(f"ledger_id > {initial_max_id}"), "ledger_id", "id"
    )
    ledger_id_mapping = {
        key: model.tables["time_entries"][entry_id]["ledger_id"]
        for key, entry_id in entry_id_by_ledger_id.items()
    }
    assert all(key > initial_max_id for key in ledger_id_mapping.values())
    for name in STATE_TABLES:
        rows = records(state[name])
        for row in (
            row for row in rows if row.get("ledger_id", initial_max_id) > initial_max_id
        ):
            row["ledger_id"] = ledger_id_mapping[row["ledger_id"]]
        assert_same_rows(rows, model.rows(name))
