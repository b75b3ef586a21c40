"""String cleaning functions and predicates. Predicates return false for null input."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII control characters and space (0x00-0x20).
_PADDING_CHARS = "".join(map(chr, range(0x21)))
_WORD_CHAR_PATTERN = r"[\p{L}\p{Nd}_]"


def strip_padding(text: Column | str) -> Column:
    """Remove spaces and control characters from both ends; ``trim`` would leave tabs."""
    return F.btrim(text, F.lit(_PADDING_CHARS))


def clean_upper(text: Column | str) -> Column:
    """Normalize a code or address field by stripping padding and uppercasing it."""
    return F.upper(strip_padding(text))


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except the digits 0-9."""
    return F.regexp_replace(text, "[^0-9]+", "")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches ``pattern``."""
    return text.isNotNull() & text.rlike(rf"\A(?:{pattern})\z")


def concat_non_null(separator: str, *parts: Column | str) -> Column:
    """Concatenate the non-null parts with ``separator``; return null if all are null."""
    return F.when(F.coalesce(*parts).isNotNull(), F.concat_ws(separator, *parts))


def replace_words(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace whole words, where a word is a sequence of letters, digits and underscores."""
    for word, replacement in replacements.items():
        pattern = rf"(?<!{_WORD_CHAR_PATTERN})\Q{word}\E(?!{_WORD_CHAR_PATTERN})"
        escaped_replacement = replacement.replace("\\", r"\\").replace("$", r"\$")
        text = F.regexp_replace(text, pattern, escaped_replacement)
    return text
