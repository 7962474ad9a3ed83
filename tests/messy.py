"""Generate random test tables covering the edge cases that the schemas allow.

Nulls, blanks, ties, orphaned foreign keys, 64-bit IDs, zero IDs and corrupted pages are all common.
Keys are skewed: one issue, account, work order and email address each cover about a third of the rows.
"""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta

from tests import builders as make

RUN_DATES = (date(2024, 1, 11), date(2024, 1, 18), date(2024, 1, 25), make.RUN_DATE)
LARGE_ID_BASE = 9 * 10**17
WORDS = (
    "fixed Fixed parser the report отчёт ОТЧЁТ login page 42 again & <b> a\r\nb".split(
        " "
    )
)


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def generate_ids(size):
        return [*range(1, size), *(LARGE_ID_BASE + offset for offset in range(3))]

    def skewed_id(size):
        return 1 if rng.random() < 1 / 3 else choice([0, 999, *generate_ids(size)])

    def random_email():
        email = choice(
            ["desk@example.org"] * 5
            + [
                f"{name}@example.org"
                for name in "an ann anna bob bo cy ёж éva dan nad".split()
            ]
        )
        return choice(
            [
                email,
                email,
                email,
                email.upper(),
                f"{email}  ",
                f" {email}",
                f"x{email}"[:-1],
                "",
                " ",
                None,
            ]
        )

    def random_name():
        return choice(
            [
                None,
                "",
                "ann",
                "ANN ",
                " ann",
                "Ёж",
                *(f"name{number}" for number in range(25)),
            ]
        )

    def random_date():
        return date(2023, 12, 24) + timedelta(
            days=choice([0, 1, 2, 4, 7, 8, 9, 16, 45, 70])
        )

    def random_timestamp():
        return datetime(2023, 12, 31, 23, tzinfo=UTC) + timedelta(
            minutes=30 * choice([*range(9), 400, 3000]), seconds=choice([0, 0, 1])
        )

    def random_comment():
        words = rng.sample(WORDS[: choice([5, 7, len(WORDS)])], choice([2, 3, 4, 5]))
        return choice(
            [
                None,
                "",
                " ",
                choice([" ", "  ", "\t"]).join(words),
                " ".join(words),
                " ".join(words),
            ]
        )

    def random_progress_log():
        dates = [
            "24.12.2023",
            "26.12.2023",
            "01.01.2024",
            "30.02.2023",
            "29.02.2024",
            "1.1.2024",
        ]
        lines = [
            make.note(
                choice(dates),
                choice([1, 1, "1.0", "-2.5"]),
                choice([1, 1, 12, "*", "1 "]),
            )
            for _ in range(9)
        ] + ["remark"]
        return choice(
            [
                None,
                "",
                *[
                    "".join(
                        choice(lines) + choice(["\n\r"] * 6 + ["\r\n", "\n\r\n", ""])
                        for _ in range(12)
                    )
                ]
                * 4,
            ]
        )

    def build_user(key):
        return make.user(
            key,
            random_email(),
            choice([0, 0, skewed_id(30)]),
            login=random_name(),
            firstname=choice([None, "", "Ann"]),
        )

    def build_issue(key):
        return make.issue(
            key,
            choice([None, skewed_id(12), skewed_id(12), skewed_id(12)]),
            choice([None, 0, 0.01, 0.3125, 0.4375, 1, 1, 2, -1, 130, 5000]),
        )

    def build_entry(key):
        work_fields = dict(
            activity_id=choice([0, 8, 8, 9]),
            hours=choice([0, -1, 0.0001, 1, 1, 1, 2.5, 45, 480]),
            comments=random_comment(),
        )
        audit_fields = dict(
            spent_on=random_date(),
            created_on=random_timestamp(),
            updated_on=random_timestamp(),
            user_name=random_name(),
        )
        flags = {
            flag: rng.random() < probability
            for flag, probability in (
                ("deleted", 0.2),
                ("posted", 0.4),
                ("retracted", 0.2),
            )
        }
        return make.entry(
            key,
            skewed_id(40),
            skewed_id(30),
            ledger_id=choice([0, skewed_id(200), skewed_id(200), -1]),
            **work_fields,
            **audit_fields,
            **flags,
        )

    def build_ledger_row(key):
        notes = choice(
            [
                None,
                "typed",
                "x Импортировано из трекера. ",
                "x Импортировано из трекера.",
            ]
        )
        ledger_fields = dict(
            work_order_id=choice([None, *[skewed_id(12)] * 5]),
            work_date=choice([None, *[random_date()] * 5]),
            who=choice([None, random_name()]),
        )
        return make.ledger_row(
            key,
            choice([None, skewed_id(300), skewed_id(300)]),
            hours=choice([None, -4, 1, 2.5, 8]),
            notes=notes,
            **ledger_fields,
        )

    tables = {
        "tracker_users": [build_user(key) for key in generate_ids(30)],
        "employees": [
            make.employee(
                key, random_email(), random_name(), choice([False, False, True, None])
            )
            for key in generate_ids(30)
        ],
        "issues": [build_issue(key) for key in [0, *generate_ids(40)]],
        "time_entries": [build_entry(key) for key in generate_ids(300)],
        "work_ledger": [build_ledger_row(key) for key in generate_ids(170)],
        "work_orders": [
            make.work_order(
                key, choice([None, 0, -1, 2, 2.5, 8, 40]), random_progress_log()
            )
            for key in [0, *generate_ids(12)]
        ],
    }

    duplicate_entries = rng.choices(tables["time_entries"][:10], k=25)
    tables["time_entries"] += [
        row | {"id": 400 + n, "created_on": random_timestamp()}
        for n, row in enumerate(duplicate_entries)
    ]

    def build_feed_records(table, build_row, to_xml, faults):
        rows = [
            row if rng.random() < 0.8 else build_row(row["id"])
            for row in tables[table]
            if row["id"] and rng.random() < 0.9
        ]
        rows += [build_row(key) for key in ["", *rng.sample(range(500, 520), 12)]]
        return [
            to_xml(row | choice(faults) if rng.random() < 0.1 else row)
            for row in rng.sample(rows, len(rows))
        ]

    def build_feed_pages(feed, records, run_date, corrupt):
        first_listing = make.pages(feed, records[:9], run_date, listing=1)
        extra_records = (
            [*records[:12], records[0].replace("<id>", "<id>#")] if corrupt else []
        )
        second_listing = make.pages(
            feed,
            records[9:] + [record.replace("1<", "7<") for record in extra_records],
            run_date,
            listing=LARGE_ID_BASE,
        )
        refetched_pages = [
            make.fetch(feed, page["body"], page["page_offset"], run_date, LARGE_ID_BASE)
            for page in second_listing
        ]
        superseded_pages = [
            page | {"body": page["body"].replace("<id>", "<id>6")}
            for page in second_listing
        ]
        invalid_pages = [
            make.fetch(feed, text, 0, run_date)
            for text in (None, "", "<errors/>", first_listing[0]["body"][:-30])
        ]
        if corrupt:
            invalid_pages += [
                make.fetch(feed, None, 0, run_date, listing=2),
                make.fetch(feed, make.body([], 250), 0, run_date, 3),
            ]
        return (
            first_listing
            + first_listing
            + superseded_pages
            + refetched_pages
            + invalid_pages
            + invalid_pages[:1]
        )

    entry_faults = [
        {"hours": "1,5"},
        {"spent_on": "2023-02-30"},
        {"issue_id": "#1"},
        {"updated_on": ""},
        {"hours": "0.12345"},
    ]
    issue_faults = [
        {"work_order_id": -3},
        {"work_order_id": "x"},
        {"story_points": "?"},
        {"story_points": 10**9},
    ]
    tables["feed_pages"] = [
        page
        for run_date in RUN_DATES
        for feed, records in (
            (
                "users",
                build_feed_records("tracker_users", build_user, make.user_xml, [{}]),
            ),
            (
                "issues",
                build_feed_records(
                    "issues",
                    build_issue,
                    lambda row: make.issue_xml(
                        row, choice([None, *[skewed_id(40)] * 4])
                    ),
                    issue_faults,
                ),
            ),
            (
                "time_entries",
                build_feed_records(
                    "time_entries", build_entry, make.entry_xml, entry_faults
                ),
            ),
        )
        for page in build_feed_pages(
            feed, records, run_date, corrupt=run_date == RUN_DATES[1]
        )
    ]
    rng.shuffle(tables["feed_pages"])
    return tables
