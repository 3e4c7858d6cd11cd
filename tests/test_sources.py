import gzip
import os
import tempfile

from pyspark.sql import functions as F

from newsflow.operators.feeds import feed_parse
from newsflow.sources.csv import archive_csv_scan, tolerant_csv_scan
from newsflow.sources.feeds import FeedPolls, read_saved_feeds, schedule_polls


def test_tolerant_scan_drops_only_long_rows(spark):
    folder = tempfile.mkdtemp(prefix="tolerant-")
    header = "id,published_time,title,summary,source,category,text"
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write(header + "\n")
        f.write("1,t,a,b,s,c,x\n")
        f.write('2,t,"a,q",b,s,c,x,extra\n')
        f.write("3,t,a,b,s,c\n")
    rows = {r.id: r for r in tolerant_csv_scan(spark, folder, header.split(",")).collect()}
    assert set(rows) == {"1", "3"}
    assert rows["3"].text is None and rows["1"].text == "x"


def test_feed_scan_fetches_file_urls(spark):
    folder = tempfile.mkdtemp(prefix="feeds-")
    # Made-up feed documents for the test.
    rss = '<rss version="2.0"><channel><item><title>A</title><pubDate>Mon, 11 Jan 2021 01:02:03 +0000</pubDate></item></channel></rss>'
    path = os.path.join(folder, "one.xml")
    with open(path, "w") as f:
        f.write(rss)
    registry = spark.createDataFrame([(1, "world", "file://" + path, True), (2, "sport", "file:///nonexistent.xml", True)],
                                     "feed_id long, category string, url string, active boolean")
    polls = tempfile.mkdtemp(prefix="polls-")
    schedule_polls(registry.withColumn("fetch_id", F.col("feed_id")).drop("category"), registry, polls)
    spark.dataSource.register(FeedPolls)
    docs = spark.read.format("feed_polls").load(polls)
    fetched = {r.feed_id: r for r in docs.collect()}
    assert fetched[1].body == rss and fetched[1].http_status == 200
    assert fetched[2].http_status is None and fetched[2].body is None
    entries = feed_parse(docs.where("feed_id = 1"), registry).collect()
    assert len(entries) == 1 and entries[0].published_time == "20210111010203"
    saved = read_saved_feeds(spark, folder).collect()
    assert saved[0].body == rss


def test_more_files_need_no_more_jobs(spark, tmp_path):
    jobs = {}
    for n in (10, 400):
        folder = tmp_path / f"files{n}"
        folder.mkdir()
        for i in range(n):
            names, values = (("id", "text"), (i, "a b")) if i % 2 else (("text", "id"), ("a b", i))
            line = f"{names[0]},{names[1]}\n{values[0]},{values[1]}\n".encode()
            if i % 3:
                (folder / f"part {i}.csv").write_bytes(line)
            else:
                (folder / f"part {i}.csv.gz").write_bytes(gzip.compress(line))
        spark.sparkContext.setJobGroup(f"scan{n}", "scan")
        rows = archive_csv_scan(spark, str(folder), ["id", "text"]).collect()
        assert sorted((int(r.id), r.text) for r in rows) == [(i, "a b") for i in range(n)]
        jobs[n] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"scan{n}"))
        spark.sparkContext.setJobGroup("", "")
    assert jobs[400] <= jobs[10] + 3  # the files are listed in jobs of their own
