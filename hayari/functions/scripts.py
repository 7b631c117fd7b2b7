"""Script detection. Japanese has no spaces, so script changes are the best word boundary signal."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

# Character ranges keyed by one-letter script code: Latin letters, digits, hiragana, katakana,
# kanji and whitespace. The ranges are valid in both Java and Python regexes.
SCRIPTS = {
    "L": "A-Za-zÀ-ÖØ-öø-ɏ\u0300-\u036fＡ-Ｚａ-ｚ",
    "D": "0-9０-９",
    "H": "ぁ-ゖゝ-ゟ",
    "K": "\u3099\u309aァ-ヺー-ヿｦ-ﾟ",
    "C": "々\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff",
    "S": "\t-\r \u0085\u00a0\u2028\u2029\u3000",
}
OTHER_SCRIPT = "O"


def script_letters(text: Column | str) -> Column:
    """Replace each character with its one-letter script code."""
    # The codes are Latin letters themselves, so replace Latin first and unmatched characters last.
    for script_code, char_ranges in SCRIPTS.items():
        text = regexp_replace(text, f"[{char_ranges}]", script_code)
    return regexp_replace(text, f"[^{''.join(SCRIPTS)}]", OTHER_SCRIPT)


def script_shape(text: Column | str) -> Column:
    """Return one script code per same-script run, such as `CH` for kanji followed by hiragana."""
    return regexp_replace(script_letters(text), r"(.)\1++", "$1")
