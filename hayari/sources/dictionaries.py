"""User dictionaries: unquoted lines of `surface,segmentation,reading,pos`."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    row_number,
    size,
    split,
    struct,
    trim,
    url_decode,
    when,
)

from hayari.sources.tables import read_table
from hayari.workspace import Folder

ENTRY_FIELDS = ("surface", "segmentation", "reading", "pos")


def read_dictionary_files(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 dictionary files into rows of `dict`, `line_no` and `line`.

    A dictionary is named after its file, without the extension. An empty file yields one blank
    line, so that it still counts as a dictionary.
    """
    raw_df = spark.read.text(path)
    lines = raw_df.select(
        _parse_dictionary_name(col("_metadata.file_path")).alias("dict"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line"),
    )
    # Large files span several splits: number lines per split, then add the preceding line count.
    line_window = Window.partitionBy("dict", "split").orderBy("position")
    cumulative_window = Window.partitionBy("dict").orderBy("split")
    splits = lines.groupBy("dict", "split").count()
    splits = splits.withColumn(
        "before", F.sum("count").over(cumulative_window) - col("count")
    )
    numbered_lines = lines.join(splits, ["dict", "split"]).select(
        "dict",
        (col("before") + row_number().over(line_window)).alias("line_no"),
        "line",
    )
    files = spark.createDataFrame(
        [(file,) for file in raw_df.inputFiles()], "file string"
    )
    dictionary_names = files.select(
        _parse_dictionary_name(col("file")).alias("dict")
    ).distinct()
    return dictionary_names.join(numbered_lines, "dict", "left").fillna(
        {"line_no": 1, "line": ""}
    )


def _parse_dictionary_name(file_uri: Column) -> Column:
    stem = regexp_extract(file_uri, r"([^/]+?)(\.[^./]*)?$", 1)
    return url_decode(replace(stem, lit("+"), lit("%2B")))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `line` into the four entry fields, which are all null unless it is well-formed."""
    fields = split("line", ",")
    fields = when((size(fields) == len(ENTRY_FIELDS)) & (fields[0] != ""), fields)
    return lines.withColumns(
        {name: fields[index] for index, name in enumerate(ENTRY_FIELDS)}
    )


def extract_dictionary_entries(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines and deduplicate by dictionary and surface, keeping the first."""
    return (
        parse_lines(lines)
        .filter("surface is not null")
        .groupBy("dict", "surface")
        .agg(F.min(struct("line_no", "segmentation", "reading", "pos")).alias("first"))
        .select("dict", "surface", "first.*")
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add the entry fields and a `status`: `blank`, `malformed`, `repeat` or `entry`."""
    entries = extract_dictionary_entries(lines).select(
        "dict", "line_no", lit(True).alias("is_entry")
    )
    status = (
        when(trim("line") == "", "blank")
        .when(isnull("surface"), "malformed")
        .when(col("is_entry"), "entry")
        .otherwise("repeat")
    )
    flagged_lines = parse_lines(lines).join(entries, ["dict", "line_no"], "left")
    return flagged_lines.withColumn("status", status).drop("is_entry")


def read_lines(spark: SparkSession, data_dir: str, *dictionaries: str) -> DataFrame:
    """Read the raw lines of the given dictionaries from the `dictionary_lines` table."""
    return read_table(spark, data_dir, "dictionary_lines").filter(
        col("dict").isin(*dictionaries)
    )


def read_entries(spark: SparkSession, data_dir: str, *dictionaries: str) -> DataFrame:
    """Read the entries of the given dictionaries from the `dictionary_lines` table."""
    return extract_dictionary_entries(read_lines(spark, data_dir, *dictionaries))


def load_entries(data_dir: str, dictionary: str, folder: Folder) -> DataFrame:
    """Read a dictionary's entries, quarantining malformed lines with `validate_entries`."""
    return validate_entries(read_lines(folder.spark, data_dir, dictionary), folder)


def validate_entries(lines: DataFrame, folder: Folder) -> DataFrame:
    """Return the valid entries and quarantine malformed lines for the dictionary's maintainer.

    Malformed lines are written to `malformed/load=<n>` in `folder`; `n` increments on each load.
    """
    malformed = parse_lines(lines).filter("surface is null and trim(line) != ''")
    quarantine = folder / "malformed"
    load_number = len(quarantine.names("load=")) + 1
    malformed.select(*lines.columns).write.mode("append").parquet(
        f"{quarantine.path}/load={load_number}"
    )
    return extract_dictionary_entries(lines)
