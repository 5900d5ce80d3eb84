"""Read and write the landing directories where a feed's Parquet files arrive."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spendwatch.operators.inserts import FILE_ORDER
from spendwatch.schema import AWARD_ACTIONS, Table, to_ddl
from spendwatch.sources import award_csv, scratch
from spendwatch.sources.csv_files import find_files, find_unlisted_files
from spendwatch.sources.files import HadoopPath, escape_glob


def read_landing_stream(
    spark: SparkSession, path: object, feed: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files at `path`, oldest first, using the feed's declared schema."""
    location = HadoopPath(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"nothing to stream at {location}")
    reader = spark.readStream.schema(to_ddl(feed.columns)).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source only accepts a single file if its path is a glob pattern.
    parent, name = escape_glob(str(location)).rsplit("/", 1)
    return reader.parquet(f"{parent}/{{{name}}}")


@scratch.temporary_stages()
def land_files(spark: SparkSession, paths: Iterable[object], landing: object) -> None:
    """Write new award CSV files as Parquet to the landing directory that the award streams read.

    `row_seq` continues from the highest value already landed. Output is published atomically by
    renaming a hidden staging directory, so a stream never sees a partial file. Part files get
    increasing modification times, so a rate-limited stream reads them in order and has no
    out-of-order data to correct.
    """
    landing_dir = HadoopPath(spark, landing)
    files = find_files(spark, paths)
    max_row_seq = 0
    if landing_dir.exists():
        reader = spark.read.schema(to_ddl(AWARD_ACTIONS.columns))
        landed_df = reader.parquet(
            escape_glob(str(landing_dir)), recursiveFileLookup=True
        )
        files = find_unlisted_files(files, landed_df.select("source_file"))
        max_row_seq = landed_df.agg(F.max("row_seq")).first()[0] or 0
    if files:
        actions = award_csv.read_actions(spark, files)
        dir_name = uuid.uuid4().hex
        staging_dir = landing_dir / f"_{dir_name}"
        resequenced_df = actions.withColumn("row_seq", col("row_seq") + max_row_seq)
        resequenced_df.orderBy(*FILE_ORDER).write.parquet(str(staging_dir))
        for mtime, part_file in enumerate(
            staging_dir.entries(), start=staging_dir.modified()
        ):
            part_file.set_modified(mtime)
        staging_dir.rename(landing_dir / dir_name)
