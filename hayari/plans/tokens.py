"""Token tables built from upstream analyzer output or by tokenizing raw text with a lexicon."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    array_union,
    arrays_zip,
    asc,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    split,
    transform,
    try_divide,
)

from hayari.functions.scripts import script_shape
from hayari.functions.text import ANY_SCRIPT_RULES
from hayari.functions.tokens import PROFILES, is_noun_term, filter_token_surfaces
from hayari.operators.ranking import rank_all
from hayari.operators.tokenizer import (
    UNKNOWN_POS,
    Tokenizer,
    infer_unknown_word_rules,
    penalize_long_words,
)
from hayari.sinks.tables import write_table
from hayari.sources.dictionaries import read_entries
from hayari.sources.settings import DEFAULT_DICTIONARY
from hayari.sources.tables import (
    DELIVERY_KEY,
    read_posts,
    read_table,
    repartition_if_small,
)
from hayari.workspace import (
    resolve_job_folder,
    materialize,
    materialize_with_metrics,
    get_next_run_folder,
)

# Part-of-speech (POS) tag of the virtual BOS/EOS token at the start and end of each post.
BOUNDARY_POS = "edge"


def token_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Flatten pre-tokenized posts to one row per token and write them to `run=<n>/tokens`."""
    tokens = _explode_tokens(
        read_table(spark, data_dir, "analyzed_posts"), "ts", "received_at"
    )
    return write_table(
        tokens, get_next_run_folder(resolve_job_folder(spark, work_dir)) / "tokens"
    )


def token_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the terms that pass each program's token filter, for comparison across profiles."""
    token = col("token")
    return (
        read_table(spark, data_dir, "analyzed_posts")
        .select(explode("tokens").alias("token"))
        .groupBy(token["surface"].alias("term"))
        .agg(
            *(
                count_if(predicate(token)).alias(profile)
                for profile, predicate in PROFILES.items()
            )
        )
        .unpivot("term", list(PROFILES), "profile", "cnt")
        .filter("cnt > 0")
        .select("profile", "term", "cnt")
    )


def lexicon_tokenize(
    spark: SparkSession, data_dir: str, dictionary: str = DEFAULT_DICTIONARY
) -> DataFrame:
    """Tokenize and POS-tag raw posts: dictionary entries first, then by minimum lexicon cost."""
    lexicon = read_table(spark, data_dir, "lexicon")
    tokenizer = Tokenizer(lexicon, read_entries(spark, data_dir, dictionary))
    return _explode_tokens(
        tokenizer.with_tokens(read_posts(spark, data_dir)), "received_at"
    )


def morphological_analysis(
    spark: SparkSession, data_dir: str, dictionary: str = DEFAULT_DICTIONARY
) -> DataFrame:
    """Tokenize and POS-tag posts in search mode, splitting compounds and inferring unknown words.

    Unlike `lexicon_tokenize`, this processes every post, with or without hiragana. An
    out-of-vocabulary word stays a single token and gets the usual POS tag for its script.
    `features` holds the components of `pos`, so the token filters apply unchanged.
    """
    posts = _tokenize_in_search_mode(read_posts(spark, data_dir), data_dir, dictionary)
    return _explode_tokens(posts, "received_at").withColumn(
        "features", split("pos", ",")
    )


def tokenizer_agreement(
    spark: SparkSession, data_dir: str, dictionary: str = DEFAULT_DICTIONARY
) -> DataFrame:
    """Compute precision and recall of search-mode nouns against the upstream analyzer's nouns.

    Nouns are grouped by their `scripts`, such as `KC` for katakana followed by kanji, to show gaps
    in lexicon coverage. Each noun counts once per row, and only in rows tokenized by both.
    """
    posts = read_table(spark, data_dir, "analyzed_posts").select(
        "text", filter_token_surfaces("tokens", is_noun_term).alias("upstream")
    )
    tokens = transform(
        "tokens", lambda token: token.withField("features", split(token.pos, ","))
    )
    return (
        _tokenize_in_search_mode(
            repartition_if_small(posts, data_dir, "analyzed_posts"),
            data_dir,
            dictionary,
        )
        .select("upstream", filter_token_surfaces(tokens, is_noun_term).alias("own"))
        .withColumn("term", explode(array_union("upstream", "own")))
        .groupBy(script_shape("term").alias("scripts"))
        .agg(
            expr("count_if(array_contains(upstream, term)) as upstream_nouns"),
            expr("count_if(array_contains(own, term)) as own_nouns"),
            expr(
                "count_if(array_contains(upstream, term) and array_contains(own, term)) agreed"
            ),
        )
        .withColumn("precision", try_divide("agreed", "own_nouns"))
        .withColumn("recall", try_divide("agreed", "upstream_nouns"))
    )


def connection_costs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Derive a tokenizer's connection cost matrix from POS bigram counts.

    `cost` is the negative log probability of `right_pos` following `left_pos`, with add-one
    smoothing so that unseen pairs have a finite cost. The table is written to
    `run=<n>/connection_costs` in the work folder.
    """
    pos_tags = transform("tokens.pos", lambda pos: coalesce(pos, lit(UNKNOWN_POS)))
    bigrams = arrays_zip(
        array_prepend("own", BOUNDARY_POS), array_append("own", BOUNDARY_POS)
    )
    bigram_counts = materialize(
        read_table(spark, data_dir, "analyzed_posts")
        .select(*DELIVERY_KEY, pos_tags.alias("own"))
        .filter("size(own) > 0")
        .distinct()
        .select(inline(bigrams).alias("left_pos", "right_pos"))
        .groupBy("left_pos", "right_pos")
        .agg(count("*").alias("cnt"))
    )
    totals = bigram_counts.groupBy("left_pos").agg(F.sum("cnt").alias("total"))
    indexed_tags, metrics = materialize_with_metrics(
        rank_all(totals, [asc("left_pos")]), n=count("*")
    )
    num_tags = metrics["n"]
    # The result is a dense matrix, so generate every cell index and then join in the POS tags.
    cells = spark.range(num_tags * num_tags).selectExpr(
        f"id div {num_tags} + 1 as y", f"id % {num_tags} + 1 as x"
    )
    costs = (
        cells.join(indexed_tags.withColumnRenamed("rank", "y"), "y")
        .join(indexed_tags.selectExpr("rank as x", "left_pos as right_pos"), "x")
        .join(bigram_counts, ["left_pos", "right_pos"], "left")
        .fillna({"cnt": 0})
        .selectExpr(
            *bigram_counts.columns, f"ln((total + {num_tags}) / (cnt + 1)) as cost"
        )
    )
    return write_table(
        costs,
        get_next_run_folder(resolve_job_folder(spark, work_dir)) / "connection_costs",
    )


def _tokenize_in_search_mode(
    posts: DataFrame, data_dir: str, dictionary: str
) -> DataFrame:
    spark = posts.sparkSession
    lexicon = read_table(spark, data_dir, "lexicon")
    tokenizer = Tokenizer(
        penalize_long_words(lexicon), read_entries(spark, data_dir, dictionary)
    )
    return tokenizer.with_tokens(
        posts, infer_unknown_word_rules(lexicon), ANY_SCRIPT_RULES
    )


def _explode_tokens(posts: DataFrame, *timestamp_cols: str) -> DataFrame:
    tokens = posts.select("*", posexplode("tokens").alias("pos_in_post", "token"))
    return tokens.select("post_id", *timestamp_cols, "pos_in_post", "token.*")
