"""Column expressions for splitting text into lines and words."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_lines(text_col: str) -> Column:
    """Split a text column on line feeds, keeping empty lines."""
    return F.split(text_col, r"\n")


def split_words(line_col: str) -> Column:
    """Tokenize a line column on single spaces.

    Leading and interior empty tokens are kept and trailing ones are dropped. An empty line yields
    one empty token, and a line of only spaces yields none. No normalisation is applied.
    """
    trimmed = F.rtrim(line_col)
    only_spaces = (trimmed == "") & (F.col(line_col) != "")
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ")
    )


def utf16_length(word_col: str) -> Column:
    """Return the length in UTF-16 code units. Characters above U+FFFF count as two."""
    return F.shiftright(F.octet_length(F.encode(word_col, "UTF-16BE")), 1)
