"""Parser for the raw feed: one line per status, deletion notice, limit notice or keep-alive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    inline,
    isnotnull,
    lit,
    schema_of_variant,
    timestamp_millis,
    trim,
    try_variant_get,
    when,
    xxhash64,
)

# Values are declared as variants so their JSON types can be checked: a type mismatch nulls only
# that field instead of coercing it. Fields outside this schema are skipped.
LINE_SCHEMA = (
    "struct<id variant, timestamp_ms variant, lang variant, text variant,"
    " user struct<id variant>, reposted struct<id variant>,"
    " delete struct<status struct<id variant>>, limit struct<track variant>>"
)
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_feed(lines: DataFrame) -> DataFrame:
    """Add each line's `kind` and typed fields. Supports batch and streaming DataFrames.

    The kinds are `keep_alive`, `status`, `deletion`, `limit` and `bad`. A status populates the
    post columns, a deletion sets `deleted_id` and a limit notice sets `withheld`.
    """
    millis = _get_string_field("timestamp_ms")
    ts = timestamp_millis(
        when(millis.rlike(r"\A[0-9]{1,13}\z"), millis.try_cast("bigint"))
    )
    typed_df = _with_json_object(lines).select(
        *lines.columns,
        _get_integer_field("id").alias("post_id"),
        ts.alias("ts"),
        _get_integer_field("user.id").alias("user_id"),
        _get_integer_field("reposted.id").alias("repost_of"),
        _get_string_field("lang").alias("lang"),
        _get_string_field("text").alias("text"),
        _get_integer_field("delete.status.id").alias("deleted_id"),
        _get_integer_field("limit.track").alias("withheld"),
    )
    kind = (
        when(trim("payload") == "", "keep_alive")
        .when(isnotnull("post_id"), "status")
        .when(isnotnull("deleted_id"), "deletion")
        .when(isnotnull("withheld"), "limit")
        .otherwise("bad")
    )
    return typed_df.withColumn("kind", kind)


def _with_json_object(lines: DataFrame) -> DataFrame:
    """Add `object`, which is null unless the payload is exactly one valid JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is
    wrapped in an array ending with a sentinel, which must be parsed as the second element.
    The parser also flags valid JSON as corrupt if it has a non-object where a struct is declared,
    so corrupt records are parsed again to check only their syntax.
    """
    sentinel = xxhash64("payload")
    wrapped = concat(
        lit('{"objects":['), "payload", lit(',{"id":'), sentinel, lit("}]}")
    )
    parsed = from_json(
        wrapped, f"objects array<{LINE_SCHEMA}>, corrupt string", STRICT_JSON_OPTIONS
    )
    next_id = try_variant_get(get("objects", 1)["id"], "$", "bigint")
    reparsed = from_json(
        "corrupt", "objects string, corrupt string", STRICT_JSON_OPTIONS
    )
    is_valid = (next_id == sentinel) & reparsed["corrupt"].isNull()
    # The generators (inline, explode) stop downstream filters from re-parsing the JSON per field.
    parsed_df = lines.select("*", inline(array(parsed)))
    return parsed_df.withColumn(
        "object", explode(array(when(is_valid, get("objects", 0))))
    )


def _get_integer_field(path: str) -> Column:
    return _cast_if_type_matches(col(f"object.{path}"), "BIGINT")


def _get_string_field(path: str) -> Column:
    return _cast_if_type_matches(col(f"object.{path}"), "STRING")


def _cast_if_type_matches(value: Column, sql_type: str) -> Column:
    return when(schema_of_variant(value) == sql_type, value.try_cast(sql_type))
