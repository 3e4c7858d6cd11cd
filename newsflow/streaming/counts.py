"""Running counts of distinct articles per canonical category on the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsflow.functions.messages import decode_article
from newsflow.operators.taxonomy import remap_category, taxonomy_lookup
from newsflow.streaming import DEFAULT_TRIGGER


def category_article_counts(messages: DataFrame, category_map: DataFrame) -> DataFrame:
    """Streaming ``(category, articles)``: distinct ids per canonical category.

    Invalid messages and NULL ids are skipped.  Each (category, id) pair is kept once
    in the deduplication state, so repeat polls and redeliveries add nothing; no
    watermark is used, so late messages count like any other.
    """
    staged = messages.select(decode_article(F.col("value")).alias("_article"))
    decoded = staged.select(F.col("_article.id").alias("id"), F.col("_article.category").alias("category"))
    mapped = remap_category(decoded, category_map, lookup=taxonomy_lookup(category_map))
    # Counting ids skips the NULL ids of invalid or id-less messages; groups left with
    # none are dropped after the count, so no filter is pushed below the JSON parse.
    counts = mapped.dropDuplicates(["category", "id"]).groupBy("category").agg(F.count("id").alias("articles"))
    return counts.where(F.col("articles") > 0)


def start_category_counts(messages: DataFrame, category_map: DataFrame, output_dir: str, checkpoint_dir: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep ``output_dir`` holding the current counts, one snapshot folder per micro-batch.

    The counts run in ``complete`` mode (there is one row per category), and each
    batch's table is written to a folder named by its batch id, so a batch replayed
    after a restart rewrites the same snapshot; readers take the newest complete one.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id:012d}")

    return (category_article_counts(messages, category_map).writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint_dir).trigger(**(trigger or DEFAULT_TRIGGER))
            .foreachBatch(write_batch).start())


def _snapshots(spark, output_dir: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(output_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    done = [n for n in names if n.startswith("batch=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{output_dir}/{n}/_SUCCESS"))]
    return sorted(done)


def read_counts(spark, output_dir: str) -> DataFrame:
    """The newest complete snapshot of the running counts."""
    names = _snapshots(spark, output_dir)
    if not names:
        return spark.createDataFrame([], "category string, articles bigint")
    return spark.read.parquet(f"{output_dir}/{names[-1]}")
