"""Builders for small input tables. All IDs, texts and payloads built here are synthetic."""

import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2025, 7, 1, 10, tzinfo=UTC)
TERM = "カスタム名詞"
STOP_WORD = "除外名詞"
NOUN = "名詞,一般"
PROPER_NOUN = "名詞,固有名詞"
VERB = "動詞,自立"
PARTICLE = "助詞,格助詞"

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_POST_FIELDS = {"post_id": _ID, "ts": _TIME, "received_at": _TIME, "user_id": _ID}
_TOKEN_FIELDS = {"surface": _TEXT, "pos": _TEXT, "features": pa.list_(_TEXT)}
_COLUMNS = {
    "posts": {**_POST_FIELDS, "repost_of": _ID, "lang": _TEXT, "text": _TEXT},
    "analyzed_posts": {
        **_POST_FIELDS,
        "text": _TEXT,
        "tokens": pa.list_(pa.struct(_TOKEN_FIELDS)),
    },
    "feed_lines": {"line_id": _ID, "received_at": _TIME, "payload": _TEXT},
    "topic_messages": {
        "message_id": _ID,
        "sender_id": _ID,
        "topic": _TEXT,
        "sent_at": _TIME,
        "value": _TEXT,
    },
    "dictionary_lines": {"dict": _TEXT, "line_no": _ID, "line": _TEXT},
    "aliases": {"alias": _TEXT, "title": _TEXT},
    "lexicon": {"entry_id": _ID, **_TOKEN_FIELDS, "cost": pa.int32()},
    "job_settings": dict.fromkeys(
        ["job", "profile", "dict", "take_rank_num", "search_keywords"], _TEXT
    ),
}
TABLES = tuple(_COLUMNS)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    for name in TABLES:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def add_file(data_dir: Path | str, name: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet part file, as a collector would."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(exist_ok=True)
    mtimes = [file.stat().st_mtime for file in table_dir.iterdir()]
    tmp_file = table_dir / "_draft"
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(_COLUMNS[name])), tmp_file)
    # File streams order files by mtime, so mtimes must differ even for back-to-back writes.
    new_mtime = max(tmp_file.stat().st_mtime, max(mtimes, default=0) + 1)
    os.utime(tmp_file, (new_mtime, new_mtime))
    tmp_file.rename(table_dir / f"part-{len(mtimes):05}.parquet")


def read_rows(data_dir: Path | str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def at(minutes: float, microseconds: int = 0) -> datetime:
    return START + timedelta(minutes=minutes, microseconds=microseconds)


def post(post_id: int, time: datetime, text: str | None, **overrides) -> dict:
    row = {
        "post_id": post_id,
        "ts": time,
        "received_at": time,
        "user_id": post_id,
        "text": text,
    }
    return row | overrides


def token(surface: str | None, pos: str = TERM) -> dict:
    features = pos.split(",") if "," in pos else ["ヨミ", pos]
    return {"surface": surface, "pos": pos, "features": features}


def analyzed_post(
    post_id: int, time: datetime, *tokens: dict | str | None, **overrides
) -> dict:
    """Build an analyzed post row. Tokens passed as strings become dictionary terms."""
    tokens = [token(tok) if isinstance(tok, str) else tok for tok in tokens]
    return post(post_id, time, "ねこ") | {"tokens": tokens} | overrides


def entry(surface: str, pos: str = TERM, segmentation: str | None = None) -> str:
    return f"{surface},{surface if segmentation is None else segmentation},ヨミ,{pos}"


def dictionary(*lines: str, name: str = "season_2", first_line: int = 1) -> list[dict]:
    return [
        {"dict": name, "line_no": n, "line": line}
        for n, line in enumerate(lines, first_line)
    ]


def lexicon(*words: tuple[str, str, int], first_id: int = 1) -> list[dict]:
    return [
        {"entry_id": n, **token(surface, pos), "cost": cost}
        for n, (surface, pos, cost) in enumerate(words, first_id)
    ]


def settings_row(job: str = "titles", **overrides) -> dict:
    row = {
        "job": job,
        "profile": "dictionary",
        "dict": "season_2",
        "take_rank_num": "10",
    }
    return row | overrides


def feed_line(line_id: int, time: datetime, payload: str | None) -> dict:
    return {"line_id": line_id, "received_at": time, "payload": payload}


def message(
    message_id: int, time: datetime, value: str | None, sender_id: int = -1
) -> dict:
    row = {"message_id": message_id, "sender_id": sender_id, "topic": "trends"}
    return row | {"sent_at": time, "value": value}
