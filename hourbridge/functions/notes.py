"""Format and parse the notes that the sync writes to the ledger and to progress logs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    make_date,
    regexp_extract_all,
    reverse,
    struct,
    substring,
    substring_index,
    transform,
)

from hourbridge.functions import ColumnOrName, as_column
from hourbridge.functions.hours import HOURS_TYPE

# Fixed wording: "Imported from the tracker." and "Planned hours updated. Was - <old> Now <new>".
IMPORT_SUFFIX = " Импортировано из трекера. "
OLD_PLAN_PREFIX = " Обновление планируемых часов. Было - "
NEW_PLAN_PREFIX = " Стало "
NOTE_END = "\n\r"

_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_VALID_DATE_PATTERNS = (
    r"(?:0[1-9]|1\d|2[0-8])\.(?:0[1-9]|1[0-2])\.(?!0000)\d{4}",
    r"(?:29|30)\.(?:0[13-9]|1[0-2])\.(?!0000)\d{4}",
    r"31\.(?:0[13578]|1[02])\.(?!0000)\d{4}",
    rf"29\.02\.(?:\d\d{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)",
)
_NOTE_PREFIX_PATTERN = rf"(?:{'|'.join(_VALID_DATE_PATTERNS)})\Q{OLD_PLAN_PREFIX}\E"
_NUMBER_PATTERN = r"-?\d{1,8}(?:\.\d{1,4})?"
_CHANGE_PATTERN = rf"{_NUMBER_PATTERN}{NEW_PLAN_PREFIX}(?:{_NUMBER_PATTERN}|\*)"
_LINE_START = r"(?<![^\r\n])"
_LINE_END = r"(?![^\r\n])"

# Match a full-line note, and a note (with its line ending) whose change is duplicated on the next line.
NOTE_PATTERN = f"{_LINE_START}{_NOTE_PREFIX_PATTERN}{_CHANGE_PATTERN}{_LINE_END}"
REPEATED_NOTE_PATTERN = rf"{_LINE_START}{_NOTE_PREFIX_PATTERN}({_CHANGE_PATTERN}){NOTE_END}(?={_NOTE_PREFIX_PATTERN}\1{_LINE_END})"


def with_import_suffix(comment: ColumnOrName) -> Column:
    """Append the import suffix to an entry's comment to form its ledger note; null stays null."""
    return concat(comment, lit(IMPORT_SUFFIX))


def has_import_suffix(notes: ColumnOrName) -> Column:
    """Return whether a ledger note ends with the suffix added by the sync; false for null."""
    return coalesce(as_column(notes).endswith(IMPORT_SUFFIX), lit(False))


def format_plan_note(run_date: date, old_text: Column, new_text: Column) -> Column:
    """Format a change in planned hours as a dated log line, including the line ending."""
    prefix = lit(f"{run_date:%d.%m.%Y}{OLD_PLAN_PREFIX}")
    return concat(prefix, old_text, lit(NEW_PLAN_PREFIX), new_text, lit(NOTE_END))


def parse_plan_changes(log: ColumnOrName) -> Column:
    """Parse a log's notes into (changed_on, note_no, old_hours, new_hours) structs, oldest first."""

    def parse_note(note: Column, index: Column) -> Column:
        day, month, year = (
            substring(note, start, length).cast("int")
            for start, length in ((1, 2), (4, 2), (7, 4))
        )
        old_text = substring_index(substring_index(note, " ", -3), " ", 1)
        return struct(
            make_date(year, month, day).alias("changed_on"),
            (index + 1).alias("note_no"),
            old_text.try_cast(HOURS_TYPE).alias("old_hours"),
            substring_index(note, " ", -1).try_cast(HOURS_TYPE).alias("new_hours"),
        )

    return transform(reverse(regexp_extract_all(log, lit(NOTE_PATTERN), 0)), parse_note)
