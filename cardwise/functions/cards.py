"""Card-number expressions.

A card is trimmed of ASCII spaces (U+0020) only. What remains is the customer
key when it is non-empty and made of ASCII digits 0-9 alone; any other
character (a tab, a newline, a letter, a full-width digit, the hex or base64
of an offline till) makes the card ``offline``, and a null or blank card is
``missing``. The digit test looks for any non-digit rather than anchoring a
pattern, because a Java ``$`` anchor would accept a trailing newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VALID = "valid"
OFFLINE = "offline"
MISSING = "missing"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def card_key(card: str | Column = "card") -> Column:
    """The card with leading and trailing U+0020 spaces removed, null when blank."""
    t = F.btrim(_col(card), F.lit(" "))
    return F.when(F.length(t) > 0, t)


def is_valid_card(card: str | Column = "card") -> Column:
    """True for a non-empty all-digit card after trimming, false otherwise (never null)."""
    t = F.btrim(_col(card), F.lit(" "))
    return F.coalesce((F.length(t) > 0) & ~t.rlike("[^0-9]"), F.lit(False))


def card_status(card: str | Column = "card") -> Column:
    """``valid``, ``offline`` or ``missing`` for a raw card value."""
    t = F.btrim(_col(card), F.lit(" "))
    return (
        F.when(t.isNull() | (F.length(t) == 0), F.lit(MISSING))
        .when(t.rlike("[^0-9]"), F.lit(OFFLINE))
        .otherwise(F.lit(VALID))
    )
