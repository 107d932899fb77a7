"""Continuous loading of announced upload files into the raw tables."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vitrine.plans import loading
from vitrine.sources.store import Lakehouse

LANDING_SCHEMA = ("id_evento bigint, bucket string, nome_arquivo string, recebido_em timestamp, "
                  "tamanho_bytes bigint, conteudo string")


def notification_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Upload notifications arriving as Parquet files in ``folder``, oldest file first."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    reader = reader.option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def stream_key(checkpoint: str) -> str:
    """A stable id of a stream, derived from its checkpoint location."""
    return hashlib.sha1(checkpoint.encode()).hexdigest()[:12]


def start_ingest_stream(spark: SparkSession, notifications: DataFrame, lake: Lakehouse, checkpoint: str,
                        refresh: bool = True, available_now: bool = True,
                        on_raw_written: Callable[[str], None] | None = None) -> StreamingQuery:
    """Load each micro-batch of notifications like a batch load and refresh if rows were loaded.

    A file already recorded in the manifest is not loaded again. The batch key
    is the stream id plus the micro-batch id, so a batch replayed after a crash
    gets the same load ids and overwrites its own partitions.
    """
    key = stream_key(checkpoint)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        load_time = dt.datetime.now(dt.timezone.utc)
        manifest = loading.ingest(spark, lake, batch, load_time, batch=f"{key}-{batch_id:010d}",
                                  skip_known=True, on_raw_written=on_raw_written)
        if refresh and manifest.filter("linhas_carregadas > 0").limit(1).count() > 0:
            loading.refresh(spark, lake, load_time)

    writer = notifications.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
