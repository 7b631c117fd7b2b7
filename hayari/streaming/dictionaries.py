"""Hot reloading of a user dictionary while a stream is running."""

import logging
from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame

from hayari.functions.keywords import Phrases
from hayari.operators.terms import Dictionary
from hayari.sources.dictionaries import validate_entries
from hayari.workspace import Folder

log = logging.getLogger(__name__)


class TermFinder(Protocol):
    """Extracts `terms` from posts that match the keyword phrases. Holds resources until closed."""

    def with_terms(self, posts: DataFrame, phrases: Phrases = ()) -> DataFrame: ...

    def close(self) -> None: ...


class ReloadingDictionary:
    """A term finder that reloads its dictionary whenever the result of `read_lines` changes.

    Each call checksums the lines. If they have changed, malformed lines are quarantined in
    `folder` and `finder_factory` builds a new finder from the valid entries.
    """

    def __init__(
        self,
        read_lines: Callable[[], DataFrame],
        folder: Folder,
        finder_factory: Callable[[DataFrame], TermFinder] = Dictionary,
    ):
        self._read_lines = read_lines
        self._folder = folder
        self._build = finder_factory
        self._version = None
        self._finder: TermFinder | None = None

    def with_terms(self, posts: DataFrame, phrases: Phrases = ()) -> DataFrame:
        """Add a `terms` column. The result must be materialized before the next call."""
        lines = self._read_lines()
        version = lines.selectExpr(
            "count(*)", "bit_xor(xxhash64(line_no, line))"
        ).first()
        if version != self._version:
            log.info("Loading a dictionary of %d lines", version[0])
            self.close()
            self._finder, self._version = (
                self._build(validate_entries(lines, self._folder)),
                version,
            )
        return self._finder.with_terms(posts, phrases)

    def close(self) -> None:
        if self._finder is not None:
            self._finder.close()
        self._finder = self._version = None
