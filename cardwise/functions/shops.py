"""Shop-name matching.

Tills write the pharmacy name with small variations: padding, upper case,
and the letter 'ё' written as 'е'. A name is matched to the shop directory on
a normalised form: spaces trimmed at both ends, Unicode lower case, 'ё'
replaced by 'е'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shop_key(shop: str | Column = "shop") -> Column:
    """Normalised shop name used to match receipts against the shop directory."""
    c = F.col(shop) if isinstance(shop, str) else shop
    return F.replace(F.lower(F.btrim(c, F.lit(" "))), F.lit("ё"), F.lit("е"))
