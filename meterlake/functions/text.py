"""Column expressions for normalizing error messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNATURE_LENGTH = 300

_LINE_PADDING = " \t\r"


def mask_numbers(text: Column) -> Column:
    """Replace each sequence of ASCII digits in `text` with a single '#'."""
    return F.regexp_replace(text, "[0-9]+", "#")


def last_line(text: Column) -> Column:
    """Return the last non-blank line, trimmed, or an empty string if there is none."""
    trimmed = F.rtrim(F.coalesce(text, F.lit("")), F.lit(_LINE_PADDING + "\n"))
    return F.ltrim(F.substring_index(trimmed, "\n", -1), F.lit(_LINE_PADDING))


def error_signature(traceback: Column) -> Column:
    """Build an error grouping key from the traceback's last line, with IDs and counts masked."""
    return F.substring(mask_numbers(last_line(traceback)), 1, SIGNATURE_LENGTH)
