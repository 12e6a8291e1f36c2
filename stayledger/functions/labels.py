"""Report period keys and their display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Period key layout per grain: the 10, 7 or 4 character prefix of an ISO date.
GRAIN_FORMATS = {"day": "yyyy-MM-dd", "month": "yyyy-MM", "year": "yyyy"}
# Long and short labels per grain ('6 Aug 2026', 'Aug 2026', '2026'; '6 Aug', 'Aug ''26', '2026').
LONG_LABELS = {"day": "d MMM yyyy", "month": "MMM yyyy", "year": "yyyy"}
SHORT_LABELS = {"day": "d MMM", "month": "MMM ''yy", "year": "yyyy"}


def period_key(d: Column, grain: str) -> Column:
    """The text key of the period holding date ``d``; NULL for a NULL date."""
    return F.date_format(d, GRAIN_FORMATS[grain])


def key_to_date(key: Column, grain: str) -> Column:
    """First day of the period named by a text key."""
    return F.to_date(key, GRAIN_FORMATS[grain])


def long_label(key: Column, grain: str) -> Column:
    return F.date_format(key_to_date(key, grain), LONG_LABELS[grain])


def short_label(key: Column, grain: str) -> Column:
    return F.date_format(key_to_date(key, grain), SHORT_LABELS[grain])
