"""Date text handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar day written YYYY-MM-DD, optionally followed by a time part
# that starts with 'T' or a space (any offset in it is ignored).
DAY_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$"


def parse_day_text(text: Column) -> tuple[Column, Column]:
    """(day, good) for a date text.

    NULL or empty text is good and gives NULL.  Otherwise the text must
    start with a valid YYYY-MM-DD calendar day, followed by nothing or a
    time part beginning with 'T' or a space; the day is the one written,
    never shifted through a time zone.  Anything else (``2025``,
    ``31/01/2025``, ``2025-02-30``) is not good and gives NULL.
    """
    blank = text.isNull() | (text == "")
    day = F.call_function("try_to_date", F.substring(text, 1, 10), F.lit("yyyy-MM-dd"))
    valid = F.coalesce(text.rlike(DAY_TEXT_PATTERN) & day.isNotNull(), F.lit(False))
    return F.when(valid, day), blank | valid
