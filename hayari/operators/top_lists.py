"""Build the top-k lists for both topics at every tick and format them for publishing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from hayari.functions.clock import window_end
from hayari.functions.messages import (
    WINDOW_WIDTHS,
    encode_items,
    format_report_lines,
    get_topic_for_width,
)
from hayari.operators.windows import SlidingWindows, explode_widths

TOP_LIST_SCHEMA = (
    "width_minutes int, window_end timestamp, distinct_terms bigint,"
    " items array<struct<term string, cnt bigint>>"
)
MESSAGE_SCHEMA = "topic string, window_end timestamp, value string"


def build_top_lists(windows: SlidingWindows, ticks: DataFrame, k: int) -> DataFrame:
    """Return one `TOP_LIST_SCHEMA` row per tick and width, including empty windows.

    `ticks` must contain `tick` and the group columns of `windows`. The result retains the groups.
    """
    top_lists = windows.lists(explode_widths(ticks, WINDOW_WIDTHS), k)
    return top_lists.select(
        *windows.groups, "width_minutes", window_end(), "distinct_terms", "items"
    )


def format_messages(top_lists: DataFrame, *extra_columns: str) -> DataFrame:
    """Format top lists as messages with `topic`, `window_end` and `value` columns."""
    return top_lists.select(
        get_topic_for_width(col("width_minutes")).alias("topic"),
        "window_end",
        encode_items("items").alias("value"),
        *extra_columns,
    )


def format_report(top_lists: DataFrame) -> DataFrame:
    """Format top lists as numbered report lines, with the header at line 0."""
    lines = format_report_lines(
        col("width_minutes"), col("distinct_terms"), col("items")
    )
    return top_lists.select(
        "width_minutes", "window_end", posexplode(lines).alias("line_no", "line")
    )
