"""Transliteration of any script to lowercase ASCII, using only native Spark expressions.

Each character in the Basic Multilingual Plane (BMP) is mapped through a static lookup table derived
from the ICU rules bundled with Spark. Characters that modify a neighbour, such as Indic vowel
signs and small kana, map to a marker that a final regex pass resolves.
"""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.basics import map_literal
from reelwright.functions.text import is_ascii

# Romanize, fold to ASCII, then drop leftover accents and the tilde that marks small kana.
_ICU_RULES = "Any-Latin; Latin-ASCII; [[:Mark:][:Format:]~] Remove; Lower"

# Conventional digraphs for Cyrillic letters that ICU romanizes with an accent, which would be stripped.
_DIGRAPHS = str.maketrans(
    {"ж": "zh", "ч": "ch", "ш": "sh", "щ": "shch", "ю": "yu", "я": "ya"}
)

# Fallbacks for letters that remain after romanization and have no ASCII mapping in ICU.
_FALLBACK_LETTERS = str.maketrans(
    {"ə": "e", "ǝ": "e", "ɔ": "o", "ʃ": "sh", "ʒ": "zh", "ʿ": "'", "ʾ": "'", "ʔ": "'"}
)

# Rules for Greek letters pronounced differently in a pair, applied before the table lookup.
_PAIR_RULES = (("(?<=[αεοάέό])[υύ]", "u"), ("γ(?=[γκξχ])", "n"))

# Markers that never otherwise occur in a transliteration, and the regex rules that resolve them.
_DROP_VOWEL, _DOUBLE_NEXT = "←", "→"
_MARK_RULES = (
    (f"(?<=sh|ch|j)i{_DROP_VOWEL}y", ""),
    (f"[aeiou]?{_DROP_VOWEL}", ""),
    (f"{_DOUBLE_NEXT}ch", "tch"),
    (f"{_DOUBLE_NEXT}([a-z&&[^aeiou]]?)", "$1$1"),
)

_INDIC = range(0x0900, 0x0D80)
_KANA = range(0x3040, 0x3100)
_PLANE = 0x10000
_COMPOSING_MARKS = "゙゚̆ﾞﾟ"
_TEXT_UNIT_PATTERN = rf"(?s)\p{{ASCII}}+|.[{_COMPOSING_MARKS}]?"
_TABLE_ENTRY_BYTES = 7


def transliterate(text: Column) -> Column:
    """Transliterate text to lowercase ASCII.

    ``Москва`` becomes ``moskva``, ``नमस्ते`` becomes ``namaste`` and ``ロッキー`` becomes ``rokki``.
    Characters with no ASCII mapping, or outside the BMP (such as emoji), are dropped. Nulls are preserved.
    """
    lookup_table, overflow_map = _build_transliteration_tables()

    def transliterate_unit(unit: Column) -> Column:
        entry = F.substring(
            F.lit(lookup_table),
            F.ascii(unit) * _TABLE_ENTRY_BYTES + 1,
            _TABLE_ENTRY_BYTES,
        ).cast("string")
        overflow_entry = F.try_element_at(
            map_literal(overflow_map, "string", "string"), unit
        )
        return F.when(is_ascii(unit), unit).otherwise(
            F.coalesce(overflow_entry, F.substring_index(entry, "\0", 1))
        )

    units = F.regexp_extract_all(
        _apply_rules(F.lower(text), _PAIR_RULES), F.lit(_TEXT_UNIT_PATTERN), 0
    )
    romanized = _apply_rules(
        F.array_join(F.transform(units, transliterate_unit), ""), _MARK_RULES
    )
    return F.when(is_ascii(text), F.lower(text)).otherwise(romanized)


def _apply_rules(text: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    for pattern, replacement in rules:
        text = F.regexp_replace(text, pattern, replacement)
    return text


@cache
def _build_transliteration_tables() -> tuple[bytes, dict[str, str]]:
    """Build a fixed-width lookup table indexed by code point, and a small overflow map for long entries and pairs."""
    chars = [
        chr(code)
        for code in range(0x80, _PLANE)
        if unicodedata.category(chr(code))[0] != "C"
    ]
    bases = map(chr, (*range(0x0430, 0x0460), *_KANA, *range(0xFF66, 0xFF9E)))
    pairs = [
        base + mark
        for base in bases
        for mark in _COMPOSING_MARKS
        if len(_normalize_nfkc(base + mark)) == 1
    ]
    mapping = dict(zip(chars + pairs, _romanize(chars + pairs), strict=True))
    mapping |= _dependent_signs(mapping)
    encoded = (mapping.get(chr(code), "").encode() for code in range(_PLANE))
    lookup_table = b"".join(
        entry[:_TABLE_ENTRY_BYTES].ljust(_TABLE_ENTRY_BYTES, b"\0") for entry in encoded
    )
    return lookup_table, {
        unit: entry
        for unit, entry in mapping.items()
        if len(unit) > 1 or len(entry.encode()) > _TABLE_ENTRY_BYTES
    }


def _normalize_nfkc(text: str) -> str:
    return unicodedata.normalize("NFKC", text)


def _romanize(units: list[str]) -> list[str]:
    icu = getattr(
        SparkSession.active()._jvm, "com.ibm.icu.text.Transliterator"
    ).getInstance(_ICU_RULES)
    batches = (
        "\n".join(units[start : start + 500]) for start in range(0, len(units), 500)
    )
    romanized = "\n".join(
        icu.transliterate(_normalize_nfkc(batch).lower().translate(_DIGRAPHS))
        for batch in batches
    )
    return (
        romanized.translate(_FALLBACK_LETTERS)
        .encode("ascii", "ignore")
        .decode()
        .split("\n")
    )


def _dependent_signs(mapping: dict[str, str]) -> dict[str, str]:
    """Return mappings for signs that replace or remove the preceding vowel, or double the following consonant."""
    signs = {}
    for sign in map(chr, (*_INDIC, *_KANA, *range(0xFF67, 0xFF70))):
        name = unicodedata.name(sign, "")
        if name.endswith("SMALL TU"):
            signs[sign] = _DOUBLE_NEXT
        elif name.endswith("VIRAMA"):
            signs[sign] = _DROP_VOWEL
        elif re.search("VOWEL SIGN|SMALL [YW]?[AIUEO]$", name):
            signs[sign] = _DROP_VOWEL + mapping[sign]
    return signs
