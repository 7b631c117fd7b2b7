"""Pure-Python reference implementations of the text rules, favoring clarity over speed."""

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable
from datetime import datetime, timedelta

MINUTE = timedelta(minutes=1)
SINGLE_SCRIPT_PATTERN = re.compile(
    "[\u30a1-\u30fa\u30fc\uff66-\uff9f]+|[\u4e00-\u9fff]+|[A-Za-z]*"
)


def prepare(text: str | None) -> str | None:
    return clean(text) if text and re.search("[\u3040-\u309f]", text) else None


def clean(text: str) -> str:
    return re.sub("https*://[^\n\r\x85\u2028\u2029]*/", "", text).replace("ｗ", "")


def is_tracked(text: str | None, keywords: str | None) -> bool:
    phrases = [
        set(phrase.split(" ")) - {""} for phrase in (keywords or "").lower().split(",")
    ]
    matched = (
        all(word in (text or "").lower() for word in words)
        for words in phrases
        if words
    )
    return not any(phrases) or any(matched)


def is_long(surface: str | None) -> bool:
    return len((surface or "").encode("utf-16-le")) >= 4


def is_noun_term(surface: str | None, pos: str | None, features: list | None) -> bool:
    is_noun = (features or [])[:2] in (["名詞", "一般"], ["名詞", "固有名詞"])
    return is_long(surface) and (is_noun or pos == "カスタム名詞")


def entries(lines: list[dict], dict_name: str) -> dict[str, tuple[list[str], str]]:
    """Map each surface form in a dictionary to its segments and POS tag."""
    parsed = {}
    for row in sorted(lines, key=lambda row: row["line_no"]):
        fields = row["line"].split(",")
        if row["dict"] == dict_name and len(fields) == 4 and fields[0]:
            parsed.setdefault(
                fields[0], (list(filter(None, fields[1].split(" "))), fields[3])
            )
    return parsed


def matches(text: str, surfaces: Collection[str]) -> list[tuple[int, str]]:
    """Return the leftmost-longest matches as (offset, surface) pairs."""
    found, i = [], 0
    candidates = [surface for surface in surfaces if surface in text]
    while i < len(text):
        longest = max(
            (word for word in candidates if text.startswith(word, i)),
            key=len,
            default="",
        )
        if longest:
            found.append((i, longest))
        i += len(longest) or 1
    return found


def find_min_cost_segmentation(
    text: str, costs: dict[str, int], max_length: int, guess_names: bool = False
) -> list[str]:
    """Return the minimum-cost segmentation, breaking ties in favor of longer words first.

    An unknown character costs 10,000. With `guess_names`, a run of unknown characters in
    the same script costs 10,000 plus 2,000 per character.
    """
    best = {len(text): (0, 0)}
    for i in reversed(range(len(text))):
        words = {text[i : i + size] for size in range(1, max_length + 1)} & costs.keys()
        run_length = (
            SINGLE_SCRIPT_PATTERN.match(text, i).end() - i if guess_names else 0
        )
        edge_costs = {1: 10_000} | {
            size: 10_000 + 2000 * size for size in range(2, run_length + 1)
        }
        edge_costs |= {len(word): costs[word] for word in words}
        best[i] = min(
            (cost + best[i + size][0], -size) for size, cost in edge_costs.items()
        )
    segments, i = [], 0
    while i < len(text):
        segments.append(text[i : i - best[i][1]])
        i += len(segments[-1])
    return segments


class Tokenizer:
    def __init__(
        self,
        lexicon: list[dict],
        user_entries: dict[str, tuple[list[str], str]],
        guess_names: bool = False,
    ):
        self._guess_names = guess_names
        by_cost_desc = sorted(lexicon, key=lambda row: (-row["cost"], -row["entry_id"]))
        self._words = {row["surface"]: row for row in by_cost_desc if row["surface"]}
        self._costs = {surface: row["cost"] for surface, row in self._words.items()}
        self._longest = max(map(len, self._words), default=1)
        self._entries = user_entries

    def tokens(self, raw_text: str | None) -> list[tuple]:
        """Tokenize raw text into (surface, pos, features, entry_id) tuples."""
        text = prepare(raw_text) or ""
        tokens = []
        offset = 0
        for start, surface in [*matches(text, self._entries), (len(text), "")]:
            for word in find_min_cost_segmentation(
                text[offset:start], self._costs, self._longest, self._guess_names
            ):
                unknown = {
                    "pos": "unknown",
                    "features": ["名詞", "一般"] if len(word) > 1 else None,
                }
                row = self._words.get(word, unknown)
                tokens.append(
                    (word, row["pos"], row.get("features"), row.get("entry_id"))
                )
            segments, pos = self._entries.get(surface, ([], None))
            tokens += [(segment, pos, None, None) for segment in segments]
            offset = start + len(surface)
        return tokens


def tick_after(time: datetime) -> datetime:
    return time.replace(second=0, microsecond=0) + MINUTE


def compute_window_counts(
    mentions: Iterable[tuple[datetime, str]], window_minutes: int
) -> dict[datetime, Counter]:
    """Count terms per sliding window, keyed by the tick at which the window ends."""
    windows = defaultdict(Counter)
    for time, term in mentions:
        for step in range(window_minutes):
            windows[tick_after(time) + step * MINUTE][term] += 1
    return windows


def top(counts: Counter, k: int) -> list[tuple[str, int]]:
    return sorted(counts.items(), key=lambda item: (-item[1], item[0]))[: max(k, 0)]


def build_tick_grid(posts: list[dict]) -> list[datetime]:
    """Return all ticks from the one after the earliest arrival to the one after the latest."""
    first, *_, last = sorted(tick_after(row["received_at"]) for row in posts)
    return [first + step * MINUTE for step in range((last - first) // MINUTE + 1)]


def build_noun_messages(
    posts: list[dict], settings: dict, tokenizer: Tokenizer, ticks: list[datetime]
) -> list[tuple]:
    """Build a noun job's messages from raw posts as (topic, tick, value, distinct term count)."""
    mentions = [
        (row["received_at"], surface)
        for row in posts
        if is_tracked(row["text"], settings["search_keywords"])
        for surface, pos, features, _ in tokenizer.tokens(row["text"])
        if is_noun_term(surface, pos, features)
        and not (
            settings["profile"] == "nouns" and re.fullmatch("[A-Za-z]+|[0-9]+", surface)
        )
    ]
    messages = []
    for topic, window_minutes in (("trends", 60), ("trends.view", 5)):
        windows = compute_window_counts(mentions, window_minutes)
        for tick in ticks:
            top_terms = top(windows[tick], int(settings["take_rank_num"]))
            value = "".join(f"{term}:{n}," for term, n in top_terms)
            messages.append((topic, tick, value, len(windows[tick])))
    return messages


def greedy_cover(coverage: dict[str, set], limit: int) -> list[tuple[str, int, int]]:
    """Select members by greedy maximum coverage, returning (member, coverage, marginal gain)."""
    selected, covered, remaining = [], set(), set(coverage)
    while remaining and len(selected) < limit:
        best = min(
            remaining, key=lambda member: (-len(coverage[member] - covered), member)
        )
        selected.append((best, len(coverage[best]), len(coverage[best] - covered)))
        covered |= coverage[best]
        remaining.remove(best)
    return selected
