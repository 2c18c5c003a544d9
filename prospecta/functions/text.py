"""Name tokens for trade names.

A site name is split on any Unicode white space; a token is kept when it is two or more
upper-case Spanish letters and is not a stopword. Case is not folded and punctuation is
not stripped, so lower-case words and words with digits or symbols drop out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stopwords left out of trade names: articles, prepositions, saint prefixes, legal-form
# abbreviations, ordinals and street words, as written in registry names.
TRADE_NAME_STOPWORDS = (
    "DE", "LA", "EL", "LOS", "LAS", "DEL", "EN", "Y", "A", "SAN", "SANTA",
    "MI", "SA", "S.A.", "CIA", "CIA.", "LTDA", "LTDA.", "C.A.", "II", "III",
    "AV", "AV.", "CALLE", "VIA", "KM", "NO", "NRO", "S/N",
)

# A kept token: two or more upper-case letters, accented vowels and Ñ included.
TOKEN_PATTERN = "^[A-ZÁÉÍÓÚÑ]{2,}$"

# Any run of Unicode white space, the no-break space included.
WHITESPACE_SPLIT = r"(?U)\s+"


def name_tokens(name: Column | str, stopwords=TRADE_NAME_STOPWORDS) -> Column:
    """Array of kept tokens of one name, in reading order, repeats kept.

    A null or blank name gives an empty array.
    """
    c = F.col(name) if isinstance(name, str) else name
    stop = F.array(*[F.lit(w) for w in stopwords])
    words = F.split(F.coalesce(c, F.lit("")), WHITESPACE_SPLIT)
    return F.filter(words, lambda w: w.rlike(TOKEN_PATTERN) & ~F.array_contains(stop, w))
