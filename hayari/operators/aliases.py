"""Resolve aliases to canonical titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce


def resolve_alias_links(aliases: DataFrame) -> DataFrame:
    """Return the first `title` per `alias` in code point order, ignoring self-references."""
    return (
        aliases.filter("title != alias")
        .groupBy("alias")
        .agg(F.min("title").alias("title"))
    )


def add_title(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add the canonical `title` for each row's `term`, falling back to the term itself."""
    title_lookup = resolve_alias_links(aliases).withColumnRenamed("alias", "term")
    return df.join(title_lookup, "term", "left").withColumn(
        "title", coalesce("title", "term")
    )
