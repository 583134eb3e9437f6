"""Case- and accent-insensitive text comparison using built-in Spark functions."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points above this have no case mapping or decomposition.
MAX_VARIANT_CODE_POINT = 0x2FFFF
# Precomposed Hangul syllables and their jamo: leading consonant, vowel and optional trailing consonant.
HANGUL_SYLLABLES = range(0xAC00, 0xD7A4)
LEADS = range(0x1100, 0x1113)
VOWELS = range(0x1161, 0x1176)
TAILS = range(0x11A8, 0x11C3)


def normalize_text(text: Column) -> Column:
    """Return a comparison key that ignores case, accents and trailing spaces.

    Accents are the combining marks produced by canonical decomposition. Letters that do not decompose, such as sharp s,
    do not match any plain letters. Spark's accent-insensitive collations are not used because their semantics differ:
    they treat some scripts as equal and some accented letters as distinct.
    """
    folded = F.regexp_replace(
        F.translate(_decompose_hangul(text), *_build_translation_table()), r"\p{M}", ""
    )
    return F.rtrim(
        F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(folded)
    )


@cache
def _build_translation_table() -> tuple[str, str]:
    """Build the ``translate`` arguments that map case and accent variants to their lowercase base characters."""
    mapping = {}
    for char in map(chr, range(MAX_VARIANT_CODE_POINT + 1)):
        if unicodedata.decomposition(char) or char.lower() != char.upper():
            base = unicodedata.normalize("NFD", char)[0]
            folded = next(
                form
                for form in (base.upper().casefold(), base.lower(), base)
                if len(form) == 1
            )
            if folded != char and not unicodedata.category(base).startswith("M"):
                mapping[char] = folded
    return "".join(mapping), "".join(mapping.values())


def _decompose_hangul(text: Column) -> Column:
    syllable_pattern = f"[{chr(HANGUL_SYLLABLES[0])}-{chr(HANGUL_SYLLABLES[-1])}]"
    n_tails = len(TAILS) + 1

    def get_jamo(code_points: range, index: Column) -> Column:
        return F.get(
            F.split(F.lit("".join(map(chr, code_points))), ""), index.cast("int")
        )

    def decompose_syllable(char: Column) -> Column:
        index = F.ascii(char) - HANGUL_SYLLABLES.start
        lead = get_jamo(LEADS, index / (n_tails * len(VOWELS)))
        vowel = get_jamo(VOWELS, index / n_tails % len(VOWELS))
        tail = get_jamo(TAILS, index % n_tails - 1)
        return F.when(
            char.rlike(syllable_pattern), F.concat_ws("", lead, vowel, tail)
        ).otherwise(char)

    chars = F.regexp_extract_all(text, F.lit("(?s)."), 0)
    return F.when(
        text.rlike(syllable_pattern),
        F.array_join(F.transform(chars, decompose_syllable), ""),
    ).otherwise(text)
