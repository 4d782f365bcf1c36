"""Normalization, key generation and tokenization for Thai and English product names."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    sha2,
    unhex,
)

# Characters preserved by cleaning. The whitespace set excludes the vertical tab and the no-break space,
# and the Thai range excludes the baht sign.
WHITESPACE = " \t\n\f\r"
ALLOWED_ASCII = string.ascii_lowercase + string.digits + WHITESPACE + "+-&"
THAI_CHAR_PATTERN = "[\u0e01-\u0e3a\u0e40-\u0e5b]"
PARENTHESES = "()"

WORD_PATTERN = f"[^{WHITESPACE}]+"


def dropped_character_pattern(extra: str = "") -> str:
    """Build a regex matching one character that cleaning removes. Characters in `extra` are preserved.

    Java matches a class of individual ASCII characters with one table lookup, so listing them and
    excluding Thai with a lookbehind is about three times faster than a single class of ranges.
    """
    return f"[^{re.escape(ALLOWED_ASCII + extra)}](?<!{THAI_CHAR_PATTERN})"


def text_lower(text: Column | str) -> Column:
    """Lowercase using Unicode rules. Apply before the character filter, which would remove uppercase letters."""
    return lower(text)


def text_keep_chars(text: Column | str, extra: str = "") -> Column:
    """Remove everything except a-z, 0-9, Thai script, whitespace, `+-&` and the `extra` characters."""
    return regexp_replace(text, dropped_character_pattern(extra), "")


def text_trim(text: Column | str) -> Column:
    """Trim leading and trailing whitespace, including tabs and line breaks. Inner whitespace is preserved."""
    return btrim(text, lit(WHITESPACE))


def clean_name(name: Column | str) -> Column:
    """Normalize a name for storage and display: lowercase, filter characters (keeping parentheses) and trim."""
    return text_trim(_filter_name_chars(name))


def key_text(name: Column | str) -> Column:
    """Normalize a name for use in the product key: like `clean_name`, but with parentheses removed."""
    text = _filter_name_chars(name)
    for parenthesis in PARENTHESES:
        text = replace(text, lit(parenthesis))
    return text_trim(text)


def text_key(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the text."""
    return unhex(sha2(text, 256))


def name_key(name: Column | str) -> Column:
    """Return the product key for a raw name: the binary SHA-256 digest of its `key_text`."""
    return text_key(key_text(name))


def key_to_hex(key: Column | str) -> Column:
    """Format a binary key as lowercase hex for reports."""
    return lower(F.hex(key))


def raw_hash(name: Column | str) -> Column:
    """Return the hex SHA-256 digest of the raw name, as used in exported files. This is not the product key."""
    return sha2(name, 256)


def words(text: Column | str) -> Column:
    """Split text on whitespace into non-empty tokens, preserving order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def first_word(text: Column | str) -> Column:
    """Return the first word, usually the brand in a product title, or an empty string if there is none."""
    return regexp_extract(text, WORD_PATTERN, 0)


def has_thai(text: Column | str) -> Column:
    """Check whether the text contains any Thai characters."""
    return rlike(text, lit(THAI_CHAR_PATTERN))


def _filter_name_chars(name: Column | str) -> Column:
    """Lowercase and filter a name. Shared by `clean_name` and `key_text` so Spark evaluates it once for both."""
    return text_keep_chars(text_lower(name), extra=PARENTHESES)
