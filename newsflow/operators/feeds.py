"""Parsing fetched RSS and Atom documents into articles, and judging the fetches.

Documents are parsed by Spark's XML reader (``from_xml``) against fixed RSS and
Atom schemas: entities are decoded and CDATA unwrapped by the parser, and a
document that is not well-formed lands in the corrupt-record field instead of
failing the job.  Entries are exploded with their position, so an entry without a
date keeps its own fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.functions.ids import article_id
from newsflow.functions.times import feed_time_fields, padded_time, unpadded_time
from newsflow.operators.lineage import materialize
from newsflow.operators.lookup import broadcast_if_small

RSS_SCHEMA = ("channel struct<item: array<struct<title: string, description: string, pubDate: string>>>, "
              "_corrupt_record string")
ATOM_SCHEMA = "entry array<struct<title: string, summary: string, published: string>>, _corrupt_record string"
WELL_FORMED_SCHEMA = "_corrupt_record string"
XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
               "ignoreSurroundingSpaces": "false"}

# Leading byte-order mark, XML declaration, comments, doctype and white space before the root
# element.  Repetition is possessive or reluctant throughout: the expression engine recurses for
# every character or part of a repeated choice otherwise, and a long prolog exhausts its stack.
_PROLOG = r"^\x{FEFF}?(?:\s++|<\?(?s:.*?)\?>|<!--(?s:.*?)-->|<!DOCTYPE[^>]*+>)*+"
ROOT_PATTERN = _PROLOG + r"<([A-Za-z_][A-Za-z0-9_.:-]*)"

HTTP_ERROR, NO_BODY, NOT_XML, NOT_FEED = "http_error", "no_body", "not_xml", "not_feed"


# Comments and CDATA sections, which may hold anything, and what follows the root element.
_OPAQUE = r"(?s)<!\[CDATA\[.*?\]\]>|<!--.*?-->"
_AFTER_FEED = r"(?s)</(?:[\w.-]+:)?(?:rss|feed)\s*>(.*)$"
_AFTER_LAST_TAG = r">([^>]*)$"

ATOM_NAMESPACE = "http://www.w3.org/2005/Atom"


def root_element(body: Column) -> Column:
    """Name of the first element of a document, or NULL; an Atom feed's is ``feed`` under any prefix."""
    name = F.regexp_extract(body, ROOT_PATTERN, 1)
    return F.when(name.endswith(":feed") & body.contains(ATOM_NAMESPACE), "feed").when(name != "", name)


def _ends_with_root(body: Column, root: Column) -> Column:
    """True when nothing but white space, comments and instructions follows the root element."""
    bare = F.regexp_replace(body, _OPAQUE, "")
    rest = F.when(root.isin("rss", "feed"), F.regexp_extract(bare, _AFTER_FEED, 1)).otherwise(
        F.regexp_extract(bare, _AFTER_LAST_TAG, 1))
    return rest.rlike(r"^\s*+(?:<\?[^>]*+>\s*+)*+$")


def _strip_bom(body: Column) -> Column:
    return F.regexp_replace(body, r"^\x{FEFF}", "")


def parse_documents(docs: DataFrame, body: str = "body") -> DataFrame:
    """Add the parse of each body: ``_root``, ``_entries`` (NULL unless a well-formed feed), ``_well_formed``.

    Each body is parsed once, with the schema its root element calls for: RSS, Atom, or
    (for any other root) a schema-free check of well-formedness.
    """
    rooted = docs.withColumn("_root", root_element(F.col(body)))
    clean = _strip_bom(F.col(body))
    root = F.col("_root")
    parsed = rooted.select(
        "*",
        F.when(root == "rss", F.from_xml(clean, RSS_SCHEMA, XML_OPTIONS)).alias("_rss"),
        F.when((root == "feed") & clean.rlike(_PROLOG + "<feed"), F.from_xml(clean, ATOM_SCHEMA, XML_OPTIONS))
        .when(root == "feed", F.from_xml(clean, ATOM_SCHEMA, XML_OPTIONS | {"ignoreNamespace": "true"})).alias("_atom"),
        _ends_with_root(clean, root).alias("_ends"),
        F.when(root.isNotNull() & ~root.isin("rss", "feed"),
               F.from_xml(clean, WELL_FORMED_SCHEMA, XML_OPTIONS)).alias("_other"))
    rss, atom, other = F.col("_rss"), F.col("_atom"), F.col("_other")
    rss_ok = F.col("_ends") & rss.isNotNull() & rss["_corrupt_record"].isNull()
    atom_ok = F.col("_ends") & atom.isNotNull() & atom["_corrupt_record"].isNull()
    other_ok = F.col("_ends") & other.isNotNull() & other["_corrupt_record"].isNull()
    rss_items = F.transform(F.coalesce(rss["channel"]["item"], F.array()), lambda e: F.struct(
        e["title"].alias("title"), e["description"].alias("summary"), e["pubDate"].alias("published")))
    atom_items = F.transform(F.coalesce(atom["entry"], F.array()), lambda e: F.struct(
        e["title"].alias("title"), e["summary"].alias("summary"), e["published"].alias("published")))
    entries = F.when(rss_ok, rss_items).when(atom_ok, atom_items)
    ok = F.coalesce(rss_ok | atom_ok | other_ok, F.lit(False))
    return parsed.select(*docs.columns, "_root", entries.alias("_entries"), ok.alias("_well_formed"))


def feed_parse(feed_docs: DataFrame, registry: DataFrame) -> DataFrame:
    """One article row per entry of every well-formed RSS or Atom fetch, repeat polls kept."""
    docs = parse_documents(feed_docs.select("fetch_id", "feed_id", "url", "fetched_at", "body")).select(
        "fetch_id", "feed_id", "url", "fetched_at", F.col("_entries").alias("_e"))
    return _entry_rows(docs, registry)


def _entry_rows(docs: DataFrame, registry: DataFrame) -> DataFrame:
    # Exploding with posexplode_outer and dropping the empty rows afterwards keeps any
    # filter on the entry array from being pushed below the projection that parses the
    # XML, where it would parse every document a second time.
    entries = docs.select(
        "fetch_id", "feed_id", "url", "fetched_at", F.posexplode_outer("_e").alias("entry_pos", "_entry")
    ).where(F.col("entry_pos").isNotNull())
    labels = broadcast_if_small(registry.select("feed_id", F.col("category").alias("_category")))
    joined = entries.join(labels, "feed_id", "left").withColumn(
        "_fields", feed_time_fields(F.col("_entry.published")))
    fields = F.col("_fields")
    published_time = F.when(fields.isNotNull(), padded_time(fields))
    staged = joined.select(
        "fetch_id", F.col("entry_pos").cast("int").alias("entry_pos"), "fetched_at",
        F.col("_entry.title").alias("title"), F.col("_entry.published").alias("published"),
        published_time.alias("published_time"), F.col("_entry.summary").alias("summary"),
        F.col("url").alias("source"), F.col("_category").alias("category"), "feed_id")
    ident = article_id(F.col("title"), F.col("published_time"), F.col("summary"), F.col("source"), F.col("category"))
    return staged.withColumn("id", ident)


FEED_PARSE_COLUMNS = ("fetch_id", "entry_pos", "id", "title", "published", "published_time", "summary",
                      "source", "category")


def feed_times(entries: DataFrame) -> DataFrame:
    """Each distinct non-NULL raw date with its padded and unpadded compact forms."""
    raw = entries.where(F.col("published").isNotNull()).groupBy(F.col("published").alias("raw")).agg(
        F.count(F.lit(1)).alias("n"))
    staged = raw.withColumn("_fields", feed_time_fields(F.col("raw")))
    fields = F.col("_fields")
    return staged.select("raw", F.when(fields.isNotNull(), padded_time(fields)).alias("padded"),
                         F.when(fields.isNotNull(), unpadded_time(fields)).alias("unpadded"), "n")


def _reason(status: Column, body: Column, root: Column, ok: Column) -> Column:
    blank = body.isNull() | (F.regexp_replace(body, r"^[\s\x{FEFF}]+", "") == "")
    return (F.when(status.isNull() | (status >= 400), F.lit(HTTP_ERROR))
            .when(status != 200, F.lit(None))
            .when(blank, F.lit(NO_BODY))
            .when(~ok, F.lit(NOT_XML))
            .when(~root.isin("rss", "feed"), F.lit(NOT_FEED)))


def broken_feed_docs(feed_docs: DataFrame) -> DataFrame:
    """Fetches that yield no articles, with the reason."""
    parsed = parse_documents(feed_docs.select("fetch_id", "feed_id", "url", "fetched_at", "http_status", "body"))
    reason = _reason(F.col("http_status"), F.col("body"), F.col("_root"), F.col("_well_formed"))
    return (parsed.select("fetch_id", "feed_id", "url", "fetched_at", "http_status", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def fetch_results(feed_docs: DataFrame) -> DataFrame:
    """``(fetch_id, feed_id, fetched_at, failed)``: whether each fetch is among the broken ones."""
    parsed = parse_documents(feed_docs.select("fetch_id", "feed_id", "fetched_at", "http_status", "body"))
    reason = _reason(F.col("http_status"), F.col("body"), F.col("_root"), F.col("_well_formed"))
    return parsed.select("fetch_id", "feed_id", "fetched_at", reason.isNotNull().alias("failed"))


def distinct_feed_articles(entries: DataFrame) -> DataFrame:
    """One row per article id: the entry of the latest fetch, with poll counts and first/last sighting."""
    pick = F.struct(F.col("fetched_at"), F.col("fetch_id"), (-F.col("entry_pos")).alias("neg_pos"),
                    *[F.col(c) for c in ("title", "published_time", "summary", "source", "category")])
    agg = entries.groupBy("id").agg(F.max(pick).alias("_b"), F.count(F.lit(1)).alias("polls"),
                                    F.min("fetched_at").alias("first_seen_at"),
                                    F.max("fetched_at").alias("last_seen_at"))
    return agg.select("id", *[F.col(f"_b.{c}").alias(c) for c in ("title", "published_time", "summary", "source",
                                                                 "category")],
                      "polls", "first_seen_at", "last_seen_at")


def feed_health(registry: DataFrame, feed_docs: DataFrame) -> DataFrame:
    """Per registered feed: fetches, usable fetches, failures, entries and the last times."""
    parsed = parse_documents(feed_docs.select("fetch_id", "feed_id", "url", "fetched_at", "http_status", "body"))
    reason = _reason(F.col("http_status"), F.col("body"), F.col("_root"), F.col("_well_formed"))
    per_fetch = materialize(parsed.select("fetch_id", "feed_id", "url", "fetched_at", F.col("_entries").alias("_e"),
                                          reason.isNotNull().alias("_failed")))
    stats = per_fetch.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("fetches"), F.sum(F.col("_e").isNotNull().cast("long")).alias("ok"),
        F.sum(F.col("_failed").cast("long")).alias("failed"),
        F.sum(F.coalesce(F.size("_e"), F.lit(0))).cast("long").alias("entries"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(F.when(F.col("_e").isNotNull(), F.col("fetched_at"))).alias("last_ok_at"))
    ids = _entry_rows(per_fetch, registry).groupBy("feed_id").agg(F.countDistinct("id").alias("distinct_ids"))
    out = registry.select("feed_id", "url", "category").join(stats, "feed_id", "left").join(ids, "feed_id", "left")
    zero = F.lit(0).cast("long")
    return out.select("feed_id", "url", "category",
                      *[F.coalesce(F.col(c), zero).alias(c) for c in ("fetches", "ok", "failed", "entries",
                                                                      "distinct_ids")],
                      "last_fetched_at", "last_ok_at")


def entry_latency(articles: DataFrame) -> DataFrame:
    """Per feed source: how long after an entry's stated time the first fetch saw it.

    ``articles`` are rows of :func:`distinct_feed_articles`.  The stated time is the
    wall-clock time as written (its zone is not kept), so the lag is approximate by up
    to the zone offset; negative lags point at feeds that date entries ahead.
    """
    stated = F.try_to_timestamp(F.col("published_time"), F.lit("yyyyMMddHHmmss"))
    lag = (F.unix_timestamp(F.col("first_seen_at")) - F.unix_timestamp(stated)) / F.lit(60.0)
    dated = articles.select("source", lag.alias("lag_minutes")).where(F.col("lag_minutes").isNotNull())
    q = F.percentile_approx("lag_minutes", [0.5, 0.9], 1000)
    return dated.groupBy("source").agg(
        F.count(F.lit(1)).alias("entries"), q[0].alias("median_lag_minutes"), q[1].alias("p90_lag_minutes"),
        F.avg((F.col("lag_minutes") < 0).cast("double")).alias("ahead_share"))
