"""Text column expressions, all evaluated by Spark's JVM (no Python UDFs).

* :func:`fold_accents` -- canonical decomposition, combining marks removed, lower case.
* :func:`title_case` -- upper-case a letter that starts a word of cased letters.
* :func:`extract_emails` / :func:`email_provider` -- address parsing.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


@functools.lru_cache(maxsize=1)
def _fold_table() -> tuple[str, str]:
    """Pairs (character, base character) for every BMP character whose canonical
    decomposition is one base character plus combining marks ('ñ' -> 'n').

    The table is derived from the running Python's Unicode database, so it needs
    no hand-kept list.  Characters that decompose into several base characters
    (Hangul syllables, a few Indic vowel signs) are left as they are.
    """
    src, dst = [], []
    for cp in range(0x80, 0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        base = "".join(x for x in unicodedata.normalize("NFD", ch) if unicodedata.category(x) != "Mn")
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


# Combining marks (general category Mn) left in the text after decomposition.
COMBINING_MARKS = r"\p{Mn}"


def fold_accents(c: ColumnOrName) -> Column:
    """Remove accents and lower-case: 'PEÑA' -> 'pena', 'Güe' -> 'gue'; '1º' stays.

    Equivalent to decomposing with NFD, dropping combining marks and lowering,
    for Latin, Greek and Cyrillic text. Nulls stay null. No trimming.
    """
    src, dst = _fold_table()
    return F.lower(F.regexp_replace(F.translate(_col(c), src, dst), COMBINING_MARKS, ""))


# A maximal run of cased letters, or a maximal run of anything else.
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{Lt}"
_CASE_RUNS = rf"[{_CASED}]+|[^{_CASED}]+"


def title_case(c: ColumnOrName) -> Column:
    """Title case: a letter is upper-cased when it is first or follows a non-cased
    character, every other letter lower-cased.

    "o'higgins" -> "O'Higgins", '1º de mayo' -> '1º De Mayo', '2do' -> '2Do'.
    Spark's ``initcap`` only restarts after white space, so the text is split into
    runs of cased and non-cased characters and each run is capitalised.
    """
    col = _col(c)
    runs = F.regexp_extract_all(col, F.lit(_CASE_RUNS), 0)
    capitalised = F.transform(
        runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
    )
    return F.when(col.isNotNull(), F.array_join(capitalised, ""))


# Pattern of one e-mail address inside free text.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"


def extract_emails(c: ColumnOrName) -> Column:
    """Every non-overlapping address in the text, left to right, case and repeats kept.

    Null text gives null; text without an address gives an empty array.
    """
    return F.regexp_extract_all(_col(c), F.lit(EMAIL_PATTERN), 0)


def email_provider(c: ColumnOrName) -> Column:
    """Lower-cased text after the first '@' up to the next '.': 'a@Yahoo.com.ar' -> 'yahoo'."""
    return F.lower(F.split_part(F.split_part(_col(c), F.lit("@"), F.lit(2)), F.lit("."), F.lit(1)))


def slice_code(c: ColumnOrName, start: int, length: int | None = None) -> Column:
    """1-based substring of a code: ``slice_code('AREA # 06001', 8, 2)`` -> '06'."""
    col = _col(c)
    if length is None:
        return F.substring(col, start, 1 << 30)
    return F.substring(col, start, length)
