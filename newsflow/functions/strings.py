"""String scrubbing used while cleansing articles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted from feed titles and summaries: apostrophe, double quote, comma.
FEED_STRIP_CHARS = "'\","

# Deleted from archive titles and summaries: an apostrophe, a carriage return, and the
# three-character sequence double quote, vertical bar, line feed.  Lone double quotes and
# line feeds are kept.
ARCHIVE_STRIP_PATTERN = "'|\r|\"\\|\n"

# The stricter variant removes both quote marks, CR and LF wherever they occur.
ARCHIVE_STRIP_PATTERN_STRICT = "['\"\r\n]"

IMAGE_TAG = "<img"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """NULL for strings that are empty or hold only spaces; other values unchanged."""
    c = _col(c)
    return F.when(F.trim(c) == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def strip_quotes(c: Column | str) -> Column:
    """Delete every apostrophe, double quote and comma."""
    return F.translate(_col(c), FEED_STRIP_CHARS, "")


def strip_archive_chars(c: Column | str, strict: bool = False) -> Column:
    """Delete apostrophes, carriage returns and the sequence ``"|`` + LF."""
    pattern = ARCHIVE_STRIP_PATTERN_STRICT if strict else ARCHIVE_STRIP_PATTERN
    return F.regexp_replace(_col(c), pattern, "")


def cut_at_image(c: Column | str, marker: str = IMAGE_TAG) -> Column:
    """Keep the text before the first ``<img`` (case-sensitive); NULL stays NULL."""
    return F.substring_index(_col(c), marker, 1)


def build_text(title: Column | str, summary: Column | str) -> Column:
    """Trimmed title, one space, trimmed summary, trimmed again (spaces only)."""
    return F.trim(F.concat(F.trim(_col(title)), F.lit(" "), F.trim(_col(summary))))


def canonical_key(c: Column | str) -> Column:
    """Lookup key of a raw category label: trimmed of spaces and upper-cased."""
    return F.upper(F.trim(_col(c)))
