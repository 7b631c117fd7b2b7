"""Message and report formats for top-k lists: arrays of `(term, cnt)` structs in rank order."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    concat,
    format_string,
    lit,
    printf,
    regexp_extract_all,
    transform,
    when,
)

# Topics and report headings keyed by window width in minutes, and the report line format.
TOPICS = {60: "trends", 5: "trends.view"}
REPORT_HEADINGS = {
    60: "Popular topics in last 60*60 seconds (%s words):",
    5: "Popular topics in last short (%s words):",
}
REPORT_LINE = "%s (%s tweets)"

WINDOW_WIDTHS = tuple(TOPICS)

# Matches one message item. The term may contain colons, and the count fits in a 64-bit integer.
ITEM_PATTERN = "([^,]+):([0-9]{1,18}),"


def get_topic_for_width(width: Column) -> Column:
    """Return the output topic for a window width."""
    return _lookup_by_width(TOPICS, width)


def encode_items(items: Column | str) -> Column:
    """Serialize a top-k list as the message value `term:count,term:count,`."""
    encoded_items = transform(
        items, lambda item: concat(item["term"], lit(":"), item["cnt"], lit(","))
    )
    return array_join(encoded_items, "")


def is_readable(value: Column) -> Column:
    """Return whether a message value consists only of well-formed items. Never returns null."""
    return coalesce(value.rlike(rf"\A(?:{ITEM_PATTERN})*+\z"), lit(False))


def decode_terms(value: Column | str) -> Column:
    """Extract the terms from a well-formed message value."""
    return regexp_extract_all(value, lit(ITEM_PATTERN), 1)


def decode_items(value: Column | str) -> Column:
    """Deserialize a well-formed message value into a top-k list."""
    counts = regexp_extract_all(value, lit(ITEM_PATTERN), 2).cast("array<bigint>")
    return arrays_zip(decode_terms(value).alias("term"), counts.alias("cnt"))


def format_report_lines(width: Column, distinct_terms: Column, items: Column) -> Column:
    """Format one window's report as a heading followed by one line per item."""
    heading = printf(_lookup_by_width(REPORT_HEADINGS, width), distinct_terms)
    lines = transform(
        items, lambda item: format_string(REPORT_LINE, item["term"], item["cnt"])
    )
    return concat(array(heading), lines)


def _lookup_by_width(mapping: dict[int, str], width: Column) -> Column:
    return coalesce(
        *(when(width == minutes, text) for minutes, text in mapping.items())
    )
