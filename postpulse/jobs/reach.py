"""Job that estimates hashtag reach: the number of distinct accounts using each hashtag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from postpulse import files
from postpulse.functions.times import floor_time, hour_label
from postpulse.operators import estimates
from postpulse.settings import DAY, HOUR
from postpulse.sources import readers, writers


def store_hashtag_reach(spark: SparkSession, posts: str, output: str) -> DataFrame:
    """Write hourly sketches of each hashtag's distinct accounts to the ``hourly_audiences`` table.

    ``estimates.estimate_reach`` can roll the table up to any longer period without rereading posts.
    The table is partitioned by UTC arrival hour, and a run overwrites only the partitions in its
    input, so each run should be given complete hours. Returns estimates for the whole table, by
    hour and by UTC day of post creation.
    """
    files.validate_paths(spark, output, posts=posts)
    posts_df = readers.read_posts(spark, posts)
    arrival_hour = floor_time("received_at", HOUR)
    sketches = estimates.hourly_audiences(
        posts_df.withColumn("arrived", arrival_hour), "arrived"
    )
    output_df = sketches.withColumn("arrived", hour_label("arrived"))
    path = f"{output}/hourly_audiences"
    files.make_folder(spark, path)
    writers.partition_overwrite_writer(
        output_df.hint("rebalance", col("arrived")), "arrived"
    ).parquet(path)
    stored_df = spark.read.schema(output_df.schema).parquet(path)
    hourly_reach = estimates.estimate_reach(stored_df, HOUR).select(
        lit("hour").alias("grain"), "*"
    )
    return hourly_reach.union(
        estimates.estimate_reach(stored_df, DAY).select(lit("day"), "*")
    )
