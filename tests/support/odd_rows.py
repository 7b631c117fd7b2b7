"""Edge-case rows for every input table. All rows, including the malformed ones, are synthetic."""

from tests.support.tables import (
    NOUN,
    PARTICLE,
    PROPER_NOUN,
    STOP_WORD,
    VERB,
    analyzed_post,
    at,
    dictionary,
    entry,
    feed_line,
    lexicon,
    message,
    post,
    settings_row,
    token,
)

MINUTES_PER_DAY = 24 * 60
MIDNIGHT_OFFSET_MINUTES = 14 * 60

_ENTRIES = [
    entry("星空"),
    entry("星空列車"),
    entry("列車旅"),
    entry("星空部", STOP_WORD),
    entry("星空", STOP_WORD),
    entry("c++ (改)"),
    entry("\\E$"),
    entry("𠮷"),
    entry("月"),
    entry("ララ"),
    entry("海風号", segmentation=" 海風  号 SEA "),
    entry("無音", segmentation=""),
    entry("空白") + " ",
    ",空,ヨミ,カスタム名詞",
    "三つ,だけ,カスタム名詞",
    "   ",
    "\u3000",
]

_TEXTS = [
    None,
    "",
    "星空列車旅の星空部と星空",
    "星空列車",
    "の𠮷😀𠮷月 c++ (改) \\E$",
    "ラララララと海風号と無音と空白",
    "星ｗ空の¥¥uff57星¥¥uff57空",
    "あ http://a.example/x 星空 httpss://b.example/列車旅\r\n星空/ http://c.example",
    "あhttp://a/\u2028星空/http://b/\u0085星空/\tHTTP://c/星空",
    "の" + "星空と列車旅" * 800,
    "\0の星空\0",
]

_POSTS = [
    *(post(n, at(n), text) for n, text in enumerate(_TEXTS)),
    *[post(-5, at(MIDNIGHT_OFFSET_MINUTES), "星空の夜", user_id=None, ts=None)] * 3,
    post(-5, at(MIDNIGHT_OFFSET_MINUTES + MINUTES_PER_DAY), "列車旅に書き直し"),
    post(
        21,
        at(MIDNIGHT_OFFSET_MINUTES, -1),
        "星空の夜",
        repost_of=-5,
        ts=at(-MINUTES_PER_DAY),
    ),
    post(
        22,
        at(MIDNIGHT_OFFSET_MINUTES, 1),
        "星空の夜",
        repost_of=-5,
        ts=at(MIDNIGHT_OFFSET_MINUTES + 90),
        user_id=21,
    ),
    post(2**63 - 1, at(120), "ちょうど星空"),
]

_MANY_TERMS = [f"語{n:03}" for n in range(150)]
_ANALYZED_POSTS = [
    analyzed_post(1, at(0), tokens=None),
    analyzed_post(2, at(0)),
    analyzed_post(
        3,
        at(1),
        None,
        token(None),
        "星空",
        token("星空") | {"pos": None},
        "𠮷",
        "月",
        "",
    ),
    analyzed_post(
        4,
        at(1),
        token("列車", NOUN) | {"features": None},
        token("列車", "名詞,"),
        text=None,
    ),
    analyzed_post(
        5,
        at(2),
        *(token(word, NOUN) for word in ["cat", "42", "a1", "Cat", "ＣＡＴ", "cat\n"]),
    ),
    analyzed_post(
        6,
        at(2),
        *(token(word, PROPER_NOUN) for word in ["cat", "42", "a,b", "ﾊﾟﾝ", "パン"]),
    ),
    analyzed_post(
        7, at(3), token("a,b", NOUN), token("の", PARTICLE), token("走る", VERB)
    ),
    *[analyzed_post(8, at(6), "星空", "列車旅", "星空", user_id=None, ts=None)] * 3,
    analyzed_post(8, at(11, 1), "星空", "海風"),
    analyzed_post(9, at(30), "海風", ts=at(20)),
    analyzed_post(10, at(30, 1), "海風", ts=at(20)),
    analyzed_post(11, at(31), "海風", "環1", ts=at(500)),
    analyzed_post(12, at(MIDNIGHT_OFFSET_MINUTES), *_MANY_TERMS),
    analyzed_post(13, at(MIDNIGHT_OFFSET_MINUTES, -1), *_MANY_TERMS[40:], "星空"),
    analyzed_post(
        14,
        at(MIDNIGHT_OFFSET_MINUTES + 300),
        *_MANY_TERMS[::7],
        None,
        token(None),
        token("", NOUN),
    ),
]

_PAYLOADS = [
    '{"id":1,"text":"\\u661f\\u7a7a\\u306e\\ud83d\\ude00","user":{"id":2},"timestamp_ms":"0"}',
    '{"id":1,"text":"列車旅の話","timestamp_ms":"17510000000000"}',
    ' {"text":7,"lang":["ja"],"user":3,"reposted":{"id":"4"},"timestamp_ms":175,"id":-2} ',
    '{"id":9223372036854775807,"user":{"id":1.5},"text":null,"delete":{"status":{"id":1}}}',
    '{"id":9223372036854775808}',
    '{"id":"3"}',
    '{"id":3.0}',
    '{"id":3,"text":"切れ',
    '{"id":3} trailing',
    '{"id":3},{"id":4}',
    '[{"id":3}]',
    "{'id':3}",
    '{"ID":3}',
    '{"delete":{"status":{"id":5}}}',
    '{"id":5,"text":"消える星空"}',
    '{"id":null,"limit":{"track":-4}}',
    '{"limit":{"track":"4"}}',
    "null",
    "<html>",
    "",
    "   ",
    "\t",
    None,
    '{"id":6,"user":{"id":2,"a":1,"a":2},"b":{"c":[{"d":1,"d":2}]},"b":0,"text":"星空の話"}',
    '{"delete":{"status":{"a":{"b":1,"b":1},"id":7}}}',
    '{"user":[{"id":2}],"reposted":"{\\"id\\":4}","delete":{"status":""},"limit":true,"id":8}',
    '{"user":3,"id":9,"lang":nul}',
    '{"user":3,"id":9,"a":{"b":01}}',
    '{"user":3,"id":9} trailing',
]

_MESSAGE_VALUES = [
    "a:2,b:1,",
    "b:5,a:b:3, a :007,b:1,",
    "",
    "a:1,",
    "a:1",
    ":1,",
    "a:1,,",
    "a:１,",
    f"a:{'9' * 18},",
    f"a:{'9' * 19},",
    "line\nbreak:1,",
    "a:1,\n",
    None,
]

_ALIAS_LINKS = [
    ("星空", "星空列車"),
    ("星空", "銀河"),
    ("星空", None),
    ("列車旅", "列車旅"),
    ("海風", "環0"),
    *((f"環{n}", f"環{(n + 1) % 5}") for n in range(5)),
    *((f"語{n:03}", f"語{n + 1:03}") for n in range(70)),
]

EDGE_CASE_ROWS = {
    "posts": _POSTS,
    "analyzed_posts": _ANALYZED_POSTS,
    "feed_lines": [
        feed_line(-n, at(n * 60), text) for n, text in enumerate(_PAYLOADS, 1)
    ],
    "topic_messages": [
        *(message(-n, at(n, 5), value) for n, value in enumerate(_MESSAGE_VALUES, 1)),
        *[message(-20, at(2, 9), "c:1,")] * 2,
        message(-21, at(0), "a:1,", sender_id=-2),
        message(-22, at(9), "", sender_id=-2),
    ],
    "dictionary_lines": [
        *dictionary(*_ENTRIES, first_line=100_000),
        *dictionary(
            entry("星空", STOP_WORD), entry("空列"), name="season_3", first_line=100_000
        ),
    ],
    "aliases": [{"alias": alias, "title": title} for alias, title in _ALIAS_LINKS],
    "lexicon": lexicon(
        ("夜", NOUN, 20_000),
        ("書き", VERB, 5),
        ("書き", NOUN, 5),
        ("直し", NOUN, -5),
        ("書き直し", NOUN, 0),
        ("", NOUN, 1),
        first_id=-10,
    ),
    "job_settings": [
        settings_row(
            "short/list=1", take_rank_num="+1", search_keywords="夜 星空,, C++ ,夜 星空"
        ),
        settings_row("no list", take_rank_num="-3"),
        settings_row("too long", take_rank_num="2147483648"),
        settings_row("no profile", profile=None),
    ],
}
