"""Text tokenisation and normalisation."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN_PATTERN = r"[\p{L}\p{N}]+"
_WORD_OR_SEPARATOR_PATTERN = r"[\p{L}\p{N}\p{M}]+|[^\p{L}\p{N}\p{M}]+"

# Latin-1 through Greek Extended: the Unicode blocks containing precomposed alphabetic characters.
_ACCENT_CODE_POINT_RANGE = range(0x00C0, 0x2000)


@cache
def _build_accent_table() -> tuple[str, str]:
    """Build two aligned strings that map lowercase and caseless precomposed letters to their base letters."""
    accented_letters, base_letters = [], []
    for letter in map(chr, _ACCENT_CODE_POINT_RANGE):
        base, *marks = unicodedata.normalize("NFD", letter)
        if marks and letter.isalpha() and letter == letter.lower():
            accented_letters.append(letter)
            base_letters.append(base)
    return "".join(accented_letters), "".join(base_letters)


def fold_case_and_accents(text: Column | str) -> Column:
    """Lowercase ``text`` and strip precomposed and combining accents. Ligatures such as œ are preserved."""
    return F.regexp_replace(
        F.translate(F.lower(text), *_build_accent_table()), r"\p{M}+", ""
    )


def tokens(text: Column | str) -> Column:
    """Return the alphanumeric tokens of ``text`` in order, after case and accent folding."""
    return F.regexp_extract_all(fold_case_and_accents(text), F.lit(_TOKEN_PATTERN), 0)


def split_text_segments(text: Column | str) -> Column:
    """Split ``text`` into word and separator segments, as structs of ``spelling`` and ``token``.

    Concatenating the spellings restores the original text. A separator token never equals a word token.
    """
    segments = F.regexp_extract_all(text, F.lit(_WORD_OR_SEPARATOR_PATTERN), 0)
    return F.transform(
        segments,
        lambda segment: F.struct(
            segment.alias("spelling"), fold_case_and_accents(segment).alias("token")
        ),
    )


def highlight(segments: Column | str, terms: Column | str, tag: str = "em") -> Column:
    """Concatenate :func:`split_text_segments` output, adding ``tag`` around words whose token is in the ``terms`` array."""

    def highlight_segment(segment: Column) -> Column:
        wrapped = F.concat(F.lit(f"<{tag}>"), segment["spelling"], F.lit(f"</{tag}>"))
        return F.when(F.array_contains(terms, segment["token"]), wrapped).otherwise(
            segment["spelling"]
        )

    return F.array_join(F.transform(segments, highlight_segment), "")


def to_title_case(text: Column | str) -> Column:
    """Convert ``text`` to title case, treating any non-letter, including digits and hyphens, as a word boundary."""
    segments = F.split(F.lower(text), r"(?<!\p{L})(?=\p{L})")
    return F.array_join(F.transform(segments, lambda segment: F.initcap(segment)), "")


def nullify_placeholder(text: Column) -> Column:
    """Replace an unresolved upstream template placeholder, such as ``%{[show][title]}``, with null."""
    return F.when(~(text.startswith("%{") & text.endswith("}")), text)
