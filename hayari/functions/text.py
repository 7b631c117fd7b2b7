"""Japanese language filtering and text cleaning, applied before term extraction."""

import unicodedata
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, lower, regexp_replace, when


@dataclass(frozen=True)
class TextRules:
    """Preprocessing rules: a required script regex, plus a URL regex and noise literal to strip."""

    script: str
    url: str
    noise: str

    def accepts(self, text: Column) -> Column:
        """Return whether the raw text passes the script filter. Never returns null."""
        return coalesce(text.rlike(self.script), lit(False))

    def clean(self, text: Column) -> Column:
        """Remove URLs and noise from the text."""
        without_urls = when(text.contains("://"), regexp_replace(text, self.url, ""))
        return F.replace(without_urls.otherwise(text), lit(self.noise))

    def prepare(self, text: Column) -> Column:
        """Return the cleaned text, or null if the raw text fails the script filter."""
        return when(self.accepts(text), self.clean(text))


# Requires hiragana. Strips each line from its first URL to its last slash, and removes the
# full-width "w" (Japanese slang for laughter).
STANDARD_RULES = TextRules(script="[\u3040-\u309f]", url="http(s*)://(.*)/", noise="ｗ")

# Legacy deployments have yen signs in place of the backslashes in the two Unicode escapes. Their
# script filter therefore accepts "0" to "¥", and they strip the literal escape instead of the "w".
AS_CODED_RULES = replace(STANDARD_RULES, script="[0-¥]", noise="¥¥uff57")

# Removes each URL separately, preserving the text between URLs.
PER_URL_RULES = replace(STANDARD_RULES, url=r"https?://\S+")

# Cleans every post, regardless of script.
ANY_SCRIPT_RULES = replace(STANDARD_RULES, script="")


def folded(term: Column | str) -> Column:
    """NFKC-normalize and lowercase a non-null term. Uses a UDF because Spark has no NFKC built-in."""

    @arrow_udf("string")
    def normalize(terms: pa.Array) -> pa.Array:
        normalized = [unicodedata.normalize("NFKC", term) for term in terms.to_pylist()]
        return pa.array(normalized, pa.string())

    return lower(normalize(term))
