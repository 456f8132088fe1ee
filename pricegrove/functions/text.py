"""Normalization of categorical text: strip surrounding whitespace and title-case each run of letters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder category for missing text, used in both training data and saved models.
MISSING_TEXT = "Nan"

# The characters with Unicode's White_Space property.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

_CASED_LETTER = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
_TITLE_CASE_WORD = r"\A[A-Z][a-z]*+\z"
_LETTERS_AND_SPACES = r"\A[\p{LC} ]*+\z"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def title_case(text: Column) -> Column:
    """Capitalize every run of cased letters: ``cr-v 4wd`` becomes ``Cr-V 4Wd``.

    ``initcap`` only treats spaces as word boundaries, so a temporary space is inserted before each run.
    The optional U+02BC handles the one letter whose capitalized form starts with an apostrophe.
    """
    spaced = F.regexp_replace(text, f"{_CASED_LETTER}+", " $0")
    return F.regexp_replace(F.initcap(spaced), rf" (?=\u02bc?{_CASED_LETTER})", "")


def standardize_text(text: Column, missing: str | None = MISSING_TEXT) -> Column:
    """Strip and title-case text, and replace null with ``missing``.

    Most values are plain words, so the first two branches provide much cheaper fast paths for them.
    """
    standardized = (
        F.when(text.rlike(_TITLE_CASE_WORD), text)
        .when(text.rlike(_LETTERS_AND_SPACES), F.initcap(F.trim(text)))
        .otherwise(title_case(strip(text)))
    )
    return F.coalesce(standardized, F.lit(missing))
