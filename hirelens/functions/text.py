"""Display helpers for long identifiers and hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ELLIPSIS = "…"


def abbreviate(text: Column, n: int) -> Column:
    """First ``n`` characters followed by a single ellipsis character; NULL for NULL."""
    return F.when(text.isNotNull(), F.concat(F.substring(text, 1, n), F.lit(ELLIPSIS)))
