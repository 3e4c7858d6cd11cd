"""Content identifiers of articles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields hashed into an article id, in this order, with no separator.
ID_FIELDS = ("title", "published_time", "summary", "source", "category")


def article_id(title: Column, published_time: Column, summary: Column,
               source: Column, category: Column) -> Column:
    """Lower-case hex SHA-1 of the UTF-8 concatenation of the fields, NULL as empty."""
    parts = [F.coalesce(c, F.lit("")) for c in (title, published_time, summary, source, category)]
    return F.sha1(F.encode(F.concat(*parts), "UTF-8"))
