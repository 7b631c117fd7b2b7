"""Language identification with a byte-level bidirectional GRU.

Each text is split into consecutive windows that are processed in batches, so per-byte throughput is
the same for one very long text as for many short ones. Per-byte predictions are averaged to label
the document.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from hayari.llm import gru
from hayari.llm.batches import flatten_to_bytes, concat_ranges, iter_text_chunks
from hayari.llm.model_tables import read_arrays, write_arrays
from hayari.llm.sampling import sample_stratified
from hayari.workspace import materialize

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
WINDOW_BYTES = 64
WINDOWS_PER_BATCH = 1024


@dataclass(frozen=True)
class LanguageModel:
    """Trained GRU weights and the language of each output class. `languages` may be empty."""

    languages: tuple[str, ...]
    weights: gru.Weights | None

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "LanguageModel":
        arrays = read_arrays(spark, path)
        languages = tuple(arrays.pop("languages").tolist())
        return cls(languages, gru.Weights(**arrays) if languages else None)

    def write(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new path so that it can label other corpora without retraining."""
        weights = self.weights._asdict() if self.weights else {}
        write_arrays(spark, path, {"languages": self.languages, **weights})

    def byte_probabilities(self, text: str) -> np.ndarray:
        """Return the language probabilities for each UTF-8 byte of `text`."""
        parts = [
            gru.predict_probabilities(self.weights, inputs).T[inputs.T != gru.PADDING]
            for _, inputs in _iter_window_batches(pa.array([text]))
        ]
        return np.concatenate([np.empty((0, len(self.languages))), *parts])

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the language probabilities for each text, averaged over its bytes."""
        sums = np.zeros((len(texts), len(self.languages)))
        for text_indices, inputs in _iter_window_batches(texts):
            byte_probs = gru.predict_probabilities(self.weights, inputs) * (
                inputs != gru.PADDING
            )
            np.add.at(sums, text_indices, byte_probs.sum(axis=1).T)
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-30)

    def identify(self, text: Column) -> Column:
        """Return a struct column with the most likely `language` and its probability, `score`.

        Null texts and texts with no letters get `und` and 0, as do all texts if the model has no
        languages. Ties go to the language that sorts first. No shuffle is required.
        """

        @arrow_udf("language string, score double")
        def language_of(texts: pa.Array) -> pa.Array:
            preds = [
                pred
                for chunk in iter_text_chunks(texts)
                for pred in self._answers(chunk)
            ]
            return pa.array(
                preds, pa.struct({"language": pa.string(), "score": pa.float64()})
            )

        # The UDF is deterministic. The flag only stops Spark from evaluating it once per field.
        return language_of.asNondeterministic()(coalesce(text.cast("string"), lit("")))

    def _answers(self, texts: pa.Array) -> list[tuple[str, float]]:
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        letter_matches = map(regex.compile(LETTER_PATTERN).search, texts.to_pylist())
        return [
            (
                (self.languages[probs.argmax()], probs.max())
                if letter_match
                else (UNDETERMINED, 0.0)
            )
            for letter_match, probs in zip(letter_matches, self.probabilities(texts))
        ]


def fit_language(
    docs: DataFrame,
    max_windows: int = 40_000,
    units: int = 8,
    steps: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Train a language identification model on the `text` and `lang` columns.

    Each distinct text contributes a few windows from pseudo-random positions, and at most
    `max_windows` are sampled from these candidates by hash. Duplicate texts and rows therefore
    count once, and the model is independent of ids and row order. Sampling and training are
    balanced across languages, so rare languages are learned despite class imbalance. Rows with a
    null language or no letters are ignored; if no rows remain, the model has no languages.
    """
    content = col("text").cast("string").cast("binary")
    window_count = ceil(length("content") / WINDOW_BYTES)
    start = (pmod(xxhash64("lot"), window_count) * WINDOW_BYTES + 1).cast("int")
    sample_keys = array(*(xxhash64("content_hash", lit(salt)) for salt in range(4)))
    candidates = materialize(
        docs.filter(col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN))
        .select(col("lang").cast("string"), content.alias("content"))
        .withColumn("content_hash", xxhash64(lit(seed), "content"))
        .withColumn("lot", explode(sample_keys))
        .select(
            "lot", "lang", substring("content", start, WINDOW_BYTES).alias("window")
        )
        .distinct()
    )
    sample = sample_stratified(candidates, "lang", max_windows)
    if not sample:
        return LanguageModel((), None)
    languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
    windows = pa.array([bytes(row.window) for row in sample])
    inputs = np.concatenate(
        [batch for _, batch in _iter_window_batches(windows)], axis=1
    )
    return LanguageModel(
        tuple(languages.tolist()), gru.train(inputs, labels, units, steps, seed)
    )


def _iter_window_batches(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split the texts into padded byte windows and yield batches of (text indices, windows)."""
    data, offsets = flatten_to_bytes(texts)
    counts = -(-np.diff(offsets) // WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), counts)
    starts = offsets[text_indices] + WINDOW_BYTES * concat_ranges(
        np.zeros_like(counts), counts
    )
    for i in range(0, len(starts), WINDOWS_PER_BATCH):
        batch_indices = text_indices[i : i + WINDOWS_PER_BATCH]
        positions = starts[i : i + WINDOWS_PER_BATCH] + np.arange(WINDOW_BYTES)[:, None]
        values = data.take(positions, mode="clip").astype(np.intp)
        yield batch_indices, np.where(
            positions < offsets[batch_indices + 1], values, gru.PADDING
        )
