"""Job settings: the profile, keywords, dictionary and top-k size of each job."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from hayari.functions.keywords import matches_any, parse_phrases
from hayari.functions.tokens import PROFILES
from hayari.sources.tables import read_table

log = logging.getLogger(__name__)

# Default parameters for reports.
DEFAULT_JOB = "titles"
DEFAULT_DICTIONARY = "season_2"
DEFAULT_K = 10


@dataclass(frozen=True)
class JobSettings:
    """One validated row of `job_settings`. A `k` below 1 produces empty rankings."""

    job: str
    profile: str
    dictionary: str
    k: int
    phrases: tuple[tuple[str, ...], ...] = ()

    def tracks(self, text: Column | str = "text") -> Column:
        """Return a boolean column that is true for posts matching this job's keywords."""
        return matches_any(text, self.phrases)


def validate_settings(settings: DataFrame, dictionary_lines: DataFrame) -> DataFrame:
    """Add the top-k size `k` and a `status` column holding `ok` or the first validation error."""
    known_dictionaries = dictionary_lines.groupBy("dict").agg(
        lit(True).alias("has_dictionary")
    )
    status = (
        when(isnull("profile") | ~col("profile").isin(*PROFILES), "bad_profile")
        .when(isnull("k"), "bad_rank")
        .when(isnull("has_dictionary"), "missing_dictionary")
        .otherwise("ok")
    )
    validated = (
        _with_k(settings)
        .join(known_dictionaries, "dict", "left")
        .withColumn("status", status)
    )
    return validated.drop("has_dictionary")


def load_jobs(
    spark: SparkSession, data_dir: str, condition: Column
) -> list[JobSettings]:
    """Load the valid settings that match `condition`. Invalid rows are logged and skipped."""
    settings = read_table(spark, data_dir, "job_settings").filter(condition)
    return _collect_valid_settings(
        validate_settings(settings, read_table(spark, data_dir, "dictionary_lines"))
    )


def load_job(spark: SparkSession, data_dir: str, job: str) -> JobSettings | None:
    """Load one job's settings. Log a warning and return None if they are missing or invalid."""
    return _get_single_job(load_jobs(spark, data_dir, col("job") == job), job)


def load_job_for_tokens(
    spark: SparkSession, data_dir: str, job: str
) -> JobSettings | None:
    """Like `load_job`, but for pre-tokenized posts: only the top-k size is validated."""
    settings = _with_k(
        read_table(spark, data_dir, "job_settings").filter(col("job") == job)
    )
    status = when(isnull("k"), "bad_rank").otherwise("ok")
    return _get_single_job(
        _collect_valid_settings(settings.withColumn("status", status)), job
    )


def load_phrases(spark: SparkSession, data_dir: str, job: str) -> list[list[str]]:
    """Load a job's keyword phrases without validating its settings. A missing job has none."""
    settings = read_table(spark, data_dir, "job_settings").filter(col("job") == job)
    row = settings.select(parse_phrases("search_keywords")).first()
    return row[0] if row else []


def _with_k(settings: DataFrame) -> DataFrame:
    raw_k = col("take_rank_num")
    return settings.withColumn(
        "k", when(raw_k.rlike(r"\A[+-]?[0-9]+\z"), raw_k.try_cast("int"))
    )


def _collect_valid_settings(validated: DataFrame) -> list[JobSettings]:
    valid_settings = []
    for row in validated.withColumn(
        "phrases", parse_phrases("search_keywords")
    ).collect():
        if row.status == "ok":
            phrases = tuple(map(tuple, row.phrases))
            valid_settings.append(
                JobSettings(row.job, row.profile, row.dict, row.k, phrases)
            )
        else:
            log.warning("The settings of job %r are invalid: %s", row.job, row.status)
    return sorted(valid_settings, key=lambda settings: settings.job)


def _get_single_job(valid_settings: list[JobSettings], job: str) -> JobSettings | None:
    if not valid_settings:
        log.warning("Job %r has no valid settings and is skipped", job)
        return None
    return valid_settings[0]
