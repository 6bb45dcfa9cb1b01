"""Expressions over name text and name kinds.

Names carry accents, Greek letters, stray white space and both composed and
decomposed Unicode forms. :func:`normalize_name` folds those variants so that
equal names compare equal. Unicode NFC composition runs in the JVM through the
ICU normaliser bundled with Spark, and only for strings that are not plain
ASCII (ASCII text is already in NFC), so no Python worker is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Rank of each name kind when one display name is picked: main heading first,
# then permuted entry, entry term, supplemental name; anything else (or NULL) last.
NAME_KIND_RANKS = {"MH": 1, "PEP": 2, "ET": 3, "NM": 4}
OTHER_NAME_KIND_RANK = 99

# Characters that separate words: anything that is not a Unicode letter or decimal digit.
WORD_SEPARATOR = r"[^\p{L}\p{Nd}]+"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nfc(text: ColumnOrName) -> Column:
    """Unicode NFC form of the text; NULL stays NULL."""
    t = _col(text)
    composed = F.call_function(
        "java_method", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), t, F.lit(False)
    )
    return F.when(t.rlike(r"[^\x00-\x7F]"), composed).otherwise(t)


def normalize_name(text: ColumnOrName) -> Column:
    """NFC, lower case, every white-space run replaced by one space, trimmed.

    Returns an empty string for text made only of white space; callers drop
    those. Case, outer white space and composed versus decomposed accents do
    not change the result.
    """
    folded = F.regexp_replace(F.lower(nfc(text)), r"\s+", " ")
    return F.trim(folded)


def name_words(text: ColumnOrName) -> Column:
    """Array of the words of the text in NFC and lower case, in order.

    Words are split at every character that is not a letter or digit, and
    empty pieces are dropped.
    """
    pieces = F.split(F.lower(nfc(text)), WORD_SEPARATOR)
    return F.filter(pieces, lambda w: w != F.lit(""))


def name_kind_rank(tty: ColumnOrName) -> Column:
    """Priority of a name kind (lower is preferred); unknown or NULL kinds rank 99."""
    t = _col(tty)
    expr = None
    for kind, rank in NAME_KIND_RANKS.items():
        expr = F.when(t == kind, rank) if expr is None else expr.when(t == kind, rank)
    return expr.otherwise(OTHER_NAME_KIND_RANK)
