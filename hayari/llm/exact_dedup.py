"""Exact deduplication by a 128-bit content hash, verified byte for byte. Runs in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    length,
    lit,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from hayari.llm.corpus import WHITESPACE_PATTERN, select_texts, deduplicate_by_doc_id
from hayari.workspace import materialize_lookup_table, materialize

# Groups are salted into buckets of about this many texts, with the leader replicated to each.
SLICE_TEXTS = 32


def without_spaces(text: Column) -> Column:
    """Remove ASCII whitespace so that texts differing only in whitespace compare equal."""
    return regexp_replace(text, WHITESPACE_PATTERN, "")


def longest_first(text: Column) -> Column:
    """Return a rank that prefers the duplicate with the most code points."""
    return -length(text)


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = lambda text: text,
    rank: Callable[[Column], Column] = lambda text: lit(0),
    hash_bytes: int = 16,
) -> DataFrame:
    """Group documents whose texts are equal after `normalize`, and pick one to keep per group.

    Returns one row per document with `doc_id`, `keep_id`, `group_size`, `kept` and the binary
    SHA-256 `digest` of the normalized text. The document whose original text has the lowest `rank`
    is kept, with ties broken by the smallest id. Null and empty texts form one group. Input rows
    are deduplicated by `doc_id`, null ids are dropped and other columns are ignored.

    Candidates are grouped by the first `hash_bytes` of the digest, so a text with a unique hash is
    never compared. Hash collisions do not affect the result.
    """
    text = col("text")
    texts = select_texts(deduplicate_by_doc_id(docs))
    content = normalize(text).cast("binary")
    digests = materialize(
        texts.select(
            "doc_id",
            rank(text).alias("rank"),
            unhex(sha2(content, 256)).alias("digest"),
        )
    )
    hashed = digests.select(
        "doc_id", "rank", substring("digest", 1, hash_bytes).alias("key")
    )
    candidates = texts.join(
        materialize_lookup_table(_join_group_leaders(hashed).drop("key")), "doc_id"
    )
    verified = materialize(
        _compare_with_leaders(candidates.withColumn("content", content))
    )
    duplicates = _join_group_leaders(verified).select("doc_id", "leader", "group_size")
    keep_id = coalesce("leader", "doc_id")
    return digests.join(duplicates, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        "digest",
    )


def _join_group_leaders(rows: DataFrame) -> DataFrame:
    """Return the rows with a duplicated `key`, joined with their `leader` and `group_size`.

    The groups are materialized before the join so that Spark can split skewed partitions.
    """
    groups = rows.groupBy("key").agg(
        F.min(struct("rank", "doc_id")).doc_id.alias("leader"),
        count("*").alias("group_size"),
    )
    return rows.join(materialize(groups.filter("group_size > 1")), "key")


def _compare_with_leaders(candidates: DataFrame) -> DataFrame:
    """Build a collision-free `key`: the leader, plus the content if it differs from the leader's."""
    is_leader = col("doc_id") == col("leader")
    num_buckets = ceil(col("group_size") / SLICE_TEXTS)
    salts = when(is_leader, sequence(lit(0), num_buckets - 1)).otherwise(
        array(pmod(xxhash64("doc_id"), num_buckets))
    )
    leader_first = Window.partitionBy("leader", "slice").orderBy(~is_leader)
    mismatch = when(
        col("content") != first("content").over(leader_first), col("content")
    )
    return (
        candidates.select(
            "doc_id", "rank", "leader", "content", explode(salts).alias("slice")
        )
        .withColumn("key", struct("leader", mismatch.alias("content")))
        .filter(~is_leader | (col("slice") == 0))
        .select("doc_id", "rank", "key")
    )
