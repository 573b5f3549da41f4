"""A file source that feeds raw rows to the streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schema import RAW_TABLE, RAW_COLUMNS, SCHEMAS
from starmart.sources.filesystem import Folder, FreshFolder


class RawFeed:
    """A feed of raw rows. Each delivery is written to a hidden subfolder and renamed once complete."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.folder.create()

    def deliver(self, df: DataFrame) -> None:
        temp_folder = FreshFolder(self.spark, self.folder.location, "_delivery")
        df.select(*RAW_COLUMNS).write.parquet(temp_folder.location)
        self.folder.publish(temp_folder.name, temp_folder.name.removeprefix("_"))

    def catch_up(self, raw: DataFrame) -> None:
        """Deliver the raw rows whose ``raw_id`` is greater than the highest already in the feed."""
        feed_df = self.spark.read.schema(SCHEMAS[RAW_TABLE]).parquet(
            self.folder.location, recursiveFileLookup=True
        )
        (last_raw_id,) = feed_df.agg(F.max("raw_id")).first()
        self.deliver(
            raw if last_raw_id is None else raw.filter(F.col("raw_id") > last_raw_id)
        )

    def stream(self) -> DataFrame:
        """Read the feed as a stream. Each micro-batch takes all pending deliveries, preserving order across batches."""
        return self.spark.readStream.schema(SCHEMAS[RAW_TABLE]).parquet(
            self.folder.location, recursiveFileLookup=True
        )
