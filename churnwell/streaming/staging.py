"""The staging load run continuously over landed rows read as a stream.

Each micro-batch runs the five insert-only loads on its own rows (the latest
row per subscriber within the batch) with its own load time.  The loads are
anti joins against their targets, so a replayed batch adds nothing and a
restart continues where the checkpoint left off.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from churnwell import schemas as S
from churnwell.plans.clean import latest_snapshot
from churnwell.plans.warehouse import Staging
from churnwell.sources.tables import spread
from churnwell.streaming.batch_table import stream_path
from churnwell.streaming.requests import run_until_caught_up


def landing_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed rows read as a stream from Parquet files at ``path``."""
    reader = spark.readStream.schema(S.RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, path))


@dataclass
class StagingStream:
    staging: Staging

    def process(self, batch: DataFrame, batch_id: int) -> None:
        load_time = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.staging.load_all(latest_snapshot(spread(batch, ["row_id"])), load_time)

    def run(self, stream: DataFrame, checkpoint: str):
        return run_until_caught_up(stream, self.process, checkpoint)
