"""Text normalisation and tokenisation as native Spark column expressions.

Java regular expressions without the Unicode flag give exactly the intended
classes: ``\\p{Punct}`` is the 32 ASCII punctuation marks (``_``, ``$``, ``<``,
``>`` and ``/`` included) and ``\\s`` is ASCII white space (space, tab, LF,
VT, FF, CR).  Digits, accented letters, curly quotes, no-break spaces and
emoji are therefore kept inside tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of ASCII punctuation or ASCII white space; each run becomes one space.
PUNCT_OR_SPACE = r"[\p{Punct}\s]+"


def normalize(text: Column) -> Column:
    """Replace each run of ASCII punctuation/white space by one space, then lower-case.

    Nothing is trimmed, so a leading or trailing run leaves one space.  NULL
    text is treated as empty.
    """
    return F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), PUNCT_OR_SPACE, " "))


def tokens(text: Column) -> Column:
    """Ordered non-empty tokens of ``text``: the space-separated pieces of ``normalize``."""
    return F.filter(F.split(normalize(text), " ", -1), lambda t: t != "")


def n_lines(text: Column) -> Column:
    """Number of lines: 0 for empty text, else LF count plus one unless the text ends in LF.

    CRLF counts once because only LF characters are counted.
    """
    lf = F.length(text) - F.length(F.regexp_replace(text, "\n", ""))
    return (F.when(F.length(text) == 0, F.lit(0))
            .otherwise(lf + F.when(text.endswith("\n"), F.lit(0)).otherwise(F.lit(1)))
            .cast("bigint"))


def strip_one_cr(line: Column) -> Column:
    """Remove one trailing carriage return, as left by CRLF files."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)
