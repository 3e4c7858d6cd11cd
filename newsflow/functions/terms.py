"""Term extraction for the vectorisers."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of two or more word characters: letters, digits of any kind, underscore.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def term_tokens(text: Column, stop_words: Collection[str]) -> Column:
    """Runs of 2+ word characters of the lower-cased text, less the stop words, in order."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)
    stops = sorted(set(stop_words))
    return F.filter(tokens, lambda t: ~t.isin(*stops)) if stops else tokens


def with_bigrams(tokens: Column) -> Column:
    """The tokens followed by every pair of adjacent tokens joined by one space."""
    n = F.greatest(F.size(tokens) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(tokens, 1, n), F.slice(tokens, 2, n), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(tokens, pairs)
