"""Helpers for parsing payloads with the standard library's JSON and HTML parsers."""

import json
from datetime import date
from html.parser import HTMLParser
from urllib.parse import urlsplit
from xml.etree.ElementTree import TreeBuilder

from tests.support import read_input


def payloads(folder, kind):
    """Return the payloads of the given kind in fetch order, each with its run date added."""
    rows = [row for row in read_input(folder, "raw_payloads") if row["kind"] == kind]
    rows.sort(key=lambda row: (row["fetched_at"], row["payload_id"]))
    return [{**row, "run_date": row["fetched_at"].date()} for row in rows]


def labels(folder, kind):
    rows = read_input(folder, "lookups")
    return {row["term"]: row["label"] for row in rows if row["kind"] == kind}


def parse_json(text):
    try:
        return json.loads(text or "")
    except ValueError:
        return None


def get_path(value, *path):
    """Return the nested value at a path of keys and indexes, or None if it is missing."""
    for key in path:
        if isinstance(key, str):
            value = value.get(key) if isinstance(value, dict) else None
        else:
            value = value[key] if isinstance(value, list) and key < len(value) else None
    return value


def as_list(value):
    return value if isinstance(value, list) else []


def number(value):
    return float(value) if type(value) in (int, float) else None


def as_int(value):
    return None if number(value) is None else int(value)


def parse_iso_date(text):
    try:
        return date.fromisoformat(text[:10]) if text[4] + text[7] == "--" else None
    except (ValueError, TypeError, IndexError):
        return None


def get_base_url(url):
    parts = urlsplit(url)
    return f"{parts.scheme}://{parts.netloc}"


def select_fields(row, *names):
    return {name: row[name] for name in names}


class _TreeParser(HTMLParser):
    VOID = {"meta", "br", "img", "hr", "input", "link"}

    def __init__(self):
        super().__init__()
        self.tree = TreeBuilder()
        self.root = self.tree.start("page", {})

    def handle_starttag(self, tag, attrs):
        if tag not in self.VOID:
            self.tree.start(tag, dict(attrs))

    def handle_endtag(self, tag):
        if tag not in self.VOID:
            self.tree.end(tag)

    def handle_data(self, data):
        self.tree.data(data)


def parse_html(text):
    parser = _TreeParser()
    parser.feed(text or "")
    return parser.root


def find_descendants(element, *tags, css_class=None):
    """Return the descendants matching any of `tags`, skipping `a` elements without an href."""
    return [
        node
        for node in element.iter()
        if node is not element
        and node.tag in tags
        and (node.tag != "a" or "href" in node.attrib)
        and (css_class is None or css_class in node.get("class", "").split())
    ]


def text_of(element):
    return "".join(element.itertext()).strip()
