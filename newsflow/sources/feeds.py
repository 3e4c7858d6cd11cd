"""Fetching feeds: a Spark data source that polls many addresses in parallel.

Each round of polls is a list of addresses, written by Spark to a folder of its own.  The
source ``feed_polls`` reads the lists and fetches what they name, a few addresses to a task,
so thousands of feeds take no longer than the slowest few.  Any address that the standard
library opens works, ``file://`` included.

::

    schedule_polls(addresses, registry, "/feeds/polls")
    spark.dataSource.register(FeedPolls)
    spark.read.format("feed_polls").load("/feeds/polls")        # every list
    spark.readStream.format("feed_polls").load("/feeds/polls")  # each list as it comes

A stream keeps the last list it has fetched in its checkpoint, and goes on after it.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from newsflow.operators.lookup import broadcast_if_small

SCAN_SCHEMA = ("fetch_id long, feed_id long, category string, url string, fetched_at timestamp, http_status int, "
               "content_type string, body string")

# Addresses that one task fetches, and how many of them at once.
TASK_POLLS, TASK_THREADS = 64, 16

# Seconds to wait for one feed.
TIMEOUT = 30

_LIST = "polls-"


def _lists(path: str) -> list[str]:
    """The names of the complete lists, oldest first."""
    store, root = fs.FileSystem.from_uri(path)
    folders = store.get_file_info(fs.FileSelector(root, allow_not_found=True))
    names = sorted(f.base_name for f in folders if f.type == fs.FileType.Directory and f.base_name.startswith(_LIST))
    marks = store.get_file_info([f"{root}/{name}/_SUCCESS" for name in names])
    return [name for name, mark in zip(names, marks) if mark.type == fs.FileType.File]


def schedule_polls(addresses: DataFrame, registry: DataFrame, path: str) -> str:
    """Write the next list of polls: each address (``fetch_id, feed_id, url``) of a registered feed, with the feed's category."""
    done = _lists(path)
    name = f"{_LIST}{int(done[-1][len(_LIST):]) + 1 if done else 0:012d}"
    labels = broadcast_if_small(registry.select("feed_id", "category"))
    addresses.join(labels, "feed_id").select("fetch_id", "feed_id", "category", "url").write.mode("overwrite").parquet(f"{path}/{name}")
    return name


@dataclass
class Polls(InputPartition):
    """Some consecutive rows of a file of a list."""

    path: str
    first: int
    rows: int


def _partitions(path: str, names: list[str], size: int) -> list[Polls]:
    store, root = fs.FileSystem.from_uri(path)
    out = []
    for name in names:
        for file in store.get_file_info(fs.FileSelector(f"{root}/{name}")):
            if file.base_name.endswith(".parquet"):
                rows = pq.read_metadata(file.path, filesystem=store).num_rows
                out += [Polls(f"{name}/{file.base_name}", first, min(size, rows - first)) for first in range(0, rows, size)]
    return out


def fetch(url: str, timeout: float = TIMEOUT) -> tuple[datetime, int | None, str | None, str | None]:
    """When an address was fetched, its status, content type and body; a failed fetch has no body."""
    status, kind, body = None, None, None
    try:
        with urllib.request.urlopen(url, timeout=timeout) as answer:
            body = answer.read().decode("utf-8", errors="replace")
            status, kind = getattr(answer, "status", None) or 200, answer.headers.get("Content-Type")
    except urllib.error.HTTPError as error:
        status = error.code
    except Exception:  # whatever one address does, the others are fetched
        pass
    return datetime.now(timezone.utc), status, kind, body


def _fetched(path: str, polls: Polls, timeout: float) -> Iterator[tuple]:
    store, root = fs.FileSystem.from_uri(path)
    rows = pq.read_table(f"{root}/{polls.path}", filesystem=store, partitioning=None).slice(polls.first, polls.rows).to_pylist()
    with ThreadPoolExecutor(TASK_THREADS) as pool:
        for row, answer in zip(rows, pool.map(lambda r: fetch(r["url"], timeout), rows)):
            yield row["fetch_id"], row["feed_id"], row["category"], row["url"], *answer


class _Scan:
    def __init__(self, options: dict):
        self.path, self.timeout = options["path"], float(options.get("timeout", TIMEOUT))
        self.size = int(options.get("polls_per_task", TASK_POLLS))

    def read(self, partition: Polls) -> Iterator[tuple]:
        return _fetched(self.path, partition, self.timeout)


class PollReader(_Scan, DataSourceReader):
    def partitions(self) -> list[Polls]:
        return _partitions(self.path, _lists(self.path), self.size)


class PollStreamReader(_Scan, DataSourceStreamReader):
    """Offsets are the names of the last list fetched."""

    def initialOffset(self) -> dict:
        return {"list": ""}

    def latestOffset(self) -> dict:
        done = _lists(self.path)
        return {"list": done[-1] if done else ""}

    def partitions(self, start: dict, end: dict) -> list[Polls]:
        return _partitions(self.path, [n for n in _lists(self.path) if start["list"] < n <= end["list"]], self.size)

    def commit(self, end: dict) -> None:
        """Lists stay, so that a batch can be fetched again."""


class FeedPolls(DataSource):
    """The fetched documents of all lists in a folder; options ``timeout`` and ``polls_per_task``."""

    @classmethod
    def name(cls) -> str:
        return "feed_polls"

    def schema(self) -> str:
        return SCAN_SCHEMA

    def reader(self, schema) -> PollReader:
        return PollReader(self.options)

    def streamReader(self, schema) -> PollStreamReader:
        return PollStreamReader(self.options)


def read_saved_feeds(spark: SparkSession, path: str) -> DataFrame:
    """Feed documents saved one per file: ``(url, body)`` with the file's path as url."""
    return (spark.read.option("wholetext", "true").text(path)
            .select(F.input_file_name().alias("url"), F.col("value").alias("body")))
