"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hayari.definitions import load_sql_definition
from tests.support.compare import assert_same_rows, collect_rows

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABEL_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32"})

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key row rank size count copies kept score places spans lines length offset target of lot"
    " content quality component unwanted_id _slice a.b"
).split()


def words(rng: random.Random, count: int, vocab_size: int = 100_000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def generate_text(rng: random.Random, count: int, vocab_size: int = 100_000) -> str:
    return " ".join(words(rng, count, vocab_size))


def make_documents(texts: list[str | None], first_id: int = 0, **columns) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, **columns}
        for doc_id, text in enumerate(texts, first_id)
    ]


_LONG_TEXT = "\n".join(generate_text(random.Random(seed), 40) for seed in range(1500))
_REPEATED_LINE = "Ein Satz, der überall steht"
EDGE_CASE_TEXTS = [
    *[
        None,
        None,
        "",
        "",
        " \t\r\n\x0b\x0c",
        "\n\n",
        " ",
        "x",
        "X",
        "12 34",
        "\x00",
        "𠮷 😀",
    ],
    *[
        _REPEATED_LINE,
        f" {_REPEATED_LINE.upper()}\r\n{_REPEATED_LINE}\t\n{_REPEATED_LINE}",
        f"a\n\n{_REPEATED_LINE.lower()}\n",
        f"{_REPEATED_LINE} ",
    ],
    *["ü" * 19, "ü" * 19, "ü" * 19, "é" * 20, "é" * 20, " " + "é" * 20, "ab" * 700],
    *[_LONG_TEXT, f"{_LONG_TEXT} and a different end"],
]
EDGE_CASE_ROWS = [
    *make_documents(EDGE_CASE_TEXTS, first_id=-10),
    {"doc_id": 2**62, "text": "x"},
]


def create_documents_df(
    spark: SparkSession, rows: list[dict], partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)
    ).repartition(partitions)


def create_noisy_documents_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a documents DataFrame with added duplicates, null IDs and conflicting columns."""
    truncated_rows = [
        row | {"text": row["text"][:-1]} for row in rows[::4] if row["text"]
    ]
    null_id_rows = [row | {"doc_id": None} for row in rows[::5]]
    return with_conflicting_columns(
        create_documents_df(spark, [*rows, *rows[::3], *truncated_rows, *null_id_rows])
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*(lit(name).alias(name) for name in CONFLICTING_COLUMNS), "*")


def write_corpus(folder: Path, documents: list[dict], labels: list[dict] = ()) -> str:
    pq.write_table(
        pa.Table.from_pylist(documents, DOCUMENT_SCHEMA), folder / "documents.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(list(labels), LABEL_SCHEMA), folder / "labels.parquet"
    )
    return str(folder)


def assert_matches_sql_definition(
    result: DataFrame, name: str, documents: list[dict]
) -> None:
    """Assert that `result` has the same columns, types and rows as the SQL definition's output."""
    with duckdb.connect() as connection:
        connection.register(
            "documents", pa.Table.from_pylist(documents, DOCUMENT_SCHEMA)
        )
        expected = connection.sql(load_sql_definition(name)).to_arrow_table()
    actual = result.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, collect_rows(expected))
