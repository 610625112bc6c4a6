"""Text normalization, matching and templating."""

import re
import string
import unicodedata
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_ACCENTED_LATIN = [
    chr(code) for code in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00))
]
_COMBINING_MARKS = "".join(map(chr, range(0x0300, 0x0370)))

# ASCII replacements for Latin letters that have no canonical decomposition.
_LIGATURES = {"ß": "ss", "æ": "ae", "œ": "oe", "þ": "th"}
_STROKED_LETTERS = {"ø": "o", "ł": "l", "đ": "d", "ð": "d", "ı": "i"}


def _strip_diacritics(letter: str) -> str:
    base = unicodedata.normalize("NFD", letter)[0]
    return _STROKED_LETTERS.get(base, base)


_UNACCENTED_LETTERS = {
    letter: _strip_diacritics(letter)
    for letter in _ACCENTED_LATIN
    if letter.islower() and _strip_diacritics(letter) != letter
}


def substitute_chars(
    text: Column, substitutions: Mapping[str, str], delete_chars: str = ""
) -> Column:
    """Replace single characters and remove those in ``delete_chars``, in one pass."""
    return F.translate(
        text, "".join(substitutions) + delete_chars, "".join(substitutions.values())
    )


def replace_in_order(text: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """Apply literal find-and-replace rules sequentially."""
    for search, replacement in rules:
        text = F.replace(text, F.lit(search), F.lit(replacement))
    return text


def is_ascii(text: Column) -> Column:
    return F.octet_length(text) == F.length(text)


def match_key(text: Column) -> Column:
    """Build a join key by lowercasing the text and stripping Latin diacritics.

    ``Amélie`` becomes ``amelie`` and ``Straße`` becomes ``strasse``.
    Other scripts, punctuation and whitespace are preserved.
    """
    lowered = F.lower(text)
    unaccented = replace_in_order(
        substitute_chars(lowered, _UNACCENTED_LETTERS, _COMBINING_MARKS),
        _LIGATURES.items(),
    )
    return F.when(is_ascii(text), lowered).otherwise(unaccented)


def flatten_newlines(text: Column) -> Column:
    """Replace each line feed with a space."""
    return F.replace(text, F.lit("\n"), F.lit(" "))


def words(text: Column, limit: int | None = None) -> Column:
    """Tokenize text into lowercase words, keeping the first ``limit`` if set. Null returns an empty array."""
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return tokens if limit is None else F.slice(tokens, 1, limit)


def keyword_flag(text: Column, keywords: Iterable[str]) -> Column:
    """Return 1 if the text contains any keyword as a case-sensitive substring, otherwise 0 (including for null)."""
    return F.when(text.rlike("|".join(map(re.escape, keywords))), 1).otherwise(0)


def yes_flag(answer: Column) -> Column:
    """Return 1 if the answer contains ``Yes``, otherwise 0. Nulls are preserved."""
    return answer.contains("Yes").cast("int")


def render_template(template: str, null_text: str = "None", **values: Column) -> Column:
    """Fill the ``{name}`` placeholders in a template. Values are never interpreted as template text."""
    parts = []
    for literal, field_name, _, _ in string.Formatter().parse(template):
        parts.append(F.lit(literal))
        if field_name is not None:
            parts.append(
                F.coalesce(values[field_name].cast("string"), F.lit(null_text))
            )
    return F.concat(*parts)


def matches_glob(name: Column, pattern: str) -> Column:
    """Check the full name against a case-sensitive glob: ``*`` matches any text and ``{a,b}`` either alternative."""
    wildcards = {"*": ".*", "{": "(?:", ",": "|", "}": ")"}
    return name.rlike(
        r"(?s)\A"
        + "".join(wildcards.get(char) or re.escape(char) for char in pattern)
        + r"\z"
    )
