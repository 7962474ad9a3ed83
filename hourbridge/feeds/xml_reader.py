"""Extract raw text from XML pages. This is the only step of feed parsing that runs in Python.

Spark's ``from_xml`` accepts trailing content after the root element and drops records with unexpected
tags, while the ``xpath`` functions fail the task on a truncated page. Using them would either hide a
malformed page or abort the run. Type conversion and validation are still done in Spark expressions.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable, Sequence
from json.encoder import encode_basestring as quoted
from operator import attrgetter, methodcaller
from typing import Any, NamedTuple
from xml.etree.ElementTree import (
    Element,
    ParseError,
    TreeBuilder,
    XMLParser,
    fromstring,
)
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Serialize this module with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Safe as a delimiter because XML cannot contain this character.
NAME_SEPARATOR = "\x1f"
# JSON parsers limit nesting, so at this depth an archived element's descendants are flattened into direct children.
MAX_NESTING_DEPTH = 64

# Takes a page's records and returns one value per record.
Reader = Callable[[Iterable[Element]], list]
_is_number = re.compile(r"[0-9]{1,18}").fullmatch
_tail = attrgetter("tail")


class ColumnExtractor(NamedTuple):
    """Extracts one column of the record schema. If ``feed`` is set, the column is null for other feeds."""

    name: str
    read: Reader
    feed: str | None = None
    data_type: str = "string"


def make_batch_reader(read_record: Callable[[Element], Any]) -> Reader:
    return lambda records: list(map(read_record, records))


def child_text(tag: str) -> Reader:
    """Return a reader for the raw text of the first child with this tag, defaulting to an empty string."""
    find_child = methodcaller("find", tag)
    return lambda records: [
        (
            ""
            if child is None
            else "".join(child.itertext()) if len(child) else child.text or ""
        )
        for child in map(find_child, records)
    ]


def child_attribute(tag: str, attribute: str) -> Reader:
    """Return a reader for an attribute of the first child with this tag, defaulting to an empty string."""
    find_child = methodcaller("find", tag)
    return lambda records: [
        "" if child is None else child.get(attribute, "")
        for child in map(find_child, records)
    ]


_value_texts = child_text("value")


def custom_fields(record: Element) -> list[tuple[str, str, str]]:
    """Return the id, name and value of every custom field, in document order."""
    fields = [
        field
        for group in record.findall("custom_fields")
        for field in group.findall("custom_field")
    ]
    return [
        (field.get("id", ""), field.get("name", ""), value)
        for field, value in zip(fields, _value_texts(fields))
    ]


def custom_field(field_id: int) -> Reader:
    """Return a reader for the value of the first custom field with this id, defaulting to an empty string."""
    target_id = str(field_id).lstrip("0")

    def read_value(record: Element) -> str:
        for group in record.findall("custom_fields"):
            for field in group.findall("custom_field"):
                raw_id = field.get("id", "")
                if raw_id.lstrip("0") == target_id and _is_number(raw_id):
                    return _value_texts([field])[0]
        return ""

    return make_batch_reader(read_value)


class FieldPath(NamedTuple):
    """Path to a field: ``a`` is the text of the first child a, ``a.b`` its attribute b, and ``cf_7`` custom field 7."""

    tag: str | None
    attribute: str | None
    custom_field: int | None

    @classmethod
    def of(cls, path: str) -> FieldPath:
        if not (
            match := re.fullmatch(r"cf_([0-9]{1,18})|([\w:-]+)(?:\.([\w:.-]+))?", path)
        ):
            raise ValueError(
                f"{path!r} is neither a tag, nor tag.attribute, nor cf_ and a number"
            )
        return cls(match[2], match[3], match[1] and int(match[1]))

    def reader(self) -> Reader:
        if self.custom_field is not None:
            return custom_field(self.custom_field)
        return (
            child_attribute(self.tag, self.attribute)
            if self.attribute
            else child_text(self.tag)
        )


def record_as_json(record: Element) -> str:
    """Serialize all of a record's elements and attributes to the JSON format described in `hourbridge.feeds.archive`."""
    direct_text = "".join(filter(None, [record.text, *map(_tail, record)])).strip()
    members = _serialize_json_members(record, direct_text, 0)
    return f'{{"#tag":{quoted(record.tag)}{members and ","}{members}}}'


def _serialize_json_members(element: Element, text: str | None, depth: int) -> str:
    """Serialize an element's JSON members, without braces. Writing directly avoids a dict and a list per element."""
    members = [
        f"{quoted('@' + name)}:{quoted(value)}" for name, value in element.items()
    ]
    if text:
        members.append(f'"#text":{quoted(text)}')
    if len(element) and depth <= MAX_NESTING_DEPTH:
        children_by_tag = {}
        for child in element if depth < MAX_NESTING_DEPTH else list(element.iter())[1:]:
            if len(child):
                child_members = _serialize_json_members(
                    child, "".join(child.itertext()), depth + 1
                )
            elif child.keys():
                child_members = _serialize_json_members(child, child.text, depth + 1)
            else:
                child_members = f'"#text":{quoted(child.text)}' if child.text else ""
            children_by_tag.setdefault(child.tag, []).append(child_members)
        members += [
            f"{quoted(tag)}:[{{{'},{'.join(children)}}}]"
            for tag, children in children_by_tag.items()
        ]
    return ",".join(members)


def field_outline(record: Element) -> tuple[str, str]:
    """Return the names of all the record's fields and of its empty fields, each joined by `NAME_SEPARATOR`.

    A field is the first child with a given tag, or one of that child's attributes, named tag.attribute.
    """
    fields = {}
    for child in record:
        if child.tag not in fields:
            attributes = child.items()
            fields[child.tag] = child.text or attributes or len(child)
            for name, value in attributes:
                fields.setdefault(f"{child.tag}.{name}", value)
    return NAME_SEPARATOR.join(fields), NAME_SEPARATOR.join(
        [name for name, content in fields.items() if not content]
    )


def _parse_tree(body: bytes) -> Element:
    # Stored bodies are always UTF-8, regardless of the encoding in the XML declaration.
    root = fromstring(body, XMLParser(encoding="utf-8"))
    if b"xmlns" not in body:
        return root
    # Tags are matched literally, so rebuild the tree without resolving namespaces.
    builder = TreeBuilder()
    parser = expat.ParserCreate("utf-8")
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data
    parser.Parse(body, True)
    return builder.close()


def _parse_root_only(body: bytes) -> Element:
    """Check that the body is well-formed but build only its root, in a third of the time of a full parse."""
    if b"<!DOCTYPE" in body:
        # Only the tree builder rejects entities that the DOCTYPE leaves unresolved.
        return Element("root", _parse_tree(body).attrib)
    root = Element("root")
    parser = expat.ParserCreate("utf-8", "}")

    def capture_root_attributes(tag: str, attributes: dict[str, str]) -> None:
        root.attrib, parser.StartElementHandler = attributes, None

    parser.StartElementHandler = capture_root_attributes
    parser.Parse(body, True)
    return root


def _read_page(body: bytes | None, readers: Sequence[Reader | None]) -> dict:
    if not body:
        return {"problem": "no_body"}
    try:
        root = _parse_tree(body) if readers else _parse_root_only(body)
    except (ParseError, expat.ExpatError):
        return {"problem": "malformed"}
    total_count = root.get("total_count", "")
    if not _is_number(total_count):
        return {"problem": "no_count"}
    columns = [reader(root) if reader else [None] * len(root) for reader in readers]
    return {"total_count": int(total_count), "records": list(zip(*columns))}


def get_page_error(body: str) -> str | None:
    """Return the error code if the body cannot be parsed as a page, otherwise None."""
    return _read_page(body.encode(), []).get("problem")


def parse_page(picks: Sequence[ColumnExtractor]) -> Column:
    """Parse ``body`` into a struct of problem (null on success), total_count and, if ``picks`` is non-empty, records."""
    record_ddl = ", ".join(
        f"{extractor.name}: {extractor.data_type}" for extractor in picks
    )
    records_field_ddl = f", records array<struct<{record_ddl}>>" if picks else ""
    page_schema = StructType.fromDDL(
        f"problem string, total_count bigint{records_field_ddl}"
    )
    arrow_page_type = to_arrow_type(page_schema)

    def parse_body(feed: str, body: bytes | None) -> pa.Array:
        readers = [
            extractor.read if extractor.feed in (None, feed) else None
            for extractor in picks
        ]
        return pa.array([_read_page(body, readers)], arrow_page_type)

    @arrow_udf(page_schema)
    def parse_xml(feeds: pa.Array, bodies: pa.Array) -> pa.Array:
        # Convert each page back to Arrow immediately, so only one is held as Python objects at a time.
        pages = zip(feeds, bodies.cast(pa.large_binary()))
        return pa.concat_arrays(
            [parse_body(feed.as_py(), body.as_py()) for feed, body in pages]
        )

    return parse_xml("feed", "body")
