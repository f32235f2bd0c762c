"""Ingest files dropped into a landing folder as a stream of line events.

Every path is read once: a file delivered again under the same path adds nothing, and a restarted query continues
where it stopped (``sources/landing.py``). Outputs written from ``foreachBatch`` go to one folder per batch id and
overwrite it, so a batch replayed after a failure replaces its own earlier output instead of adding to it. Files that
are not UTF-8 give no lines; each job writes their ``(path, size)`` to a rejects folder.
"""

from __future__ import annotations

import math
import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlake.operators.positions import latest_position, readings
from reviewlake.session import path_exists
from reviewlake.sources.landing import landed_files
from reviewlake.sources.lines import lines_and_rejects, read_lines, whole_file_lines

ROLL_BYTES = 134_217_728
ROLL_SECONDS = 3600


def stream_lines(spark: SparkSession, watch_dir: str, checkpoint: str) -> DataFrame:
    """Streaming lines of new files below ``watch_dir``, and a row without a line for each that is not UTF-8."""
    return whole_file_lines(spark, watch_dir, landed_files(spark, watch_dir, f"{checkpoint}/landed"))


def _trigger(writer, trigger: dict | None, default_seconds: float | None = None):
    if trigger:
        return writer.trigger(**trigger)
    if default_seconds:
        return writer.trigger(processingTime=f"{default_seconds} seconds")
    return writer


def _start(rows: DataFrame, write_batch, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Run ``write_batch(lines, rejects, batch_id)`` for each micro-batch; its files are read once for both."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.DISK_ONLY)
        try:
            write_batch(*lines_and_rejects(batch), batch_id)
        finally:
            batch.unpersist()

    return _trigger(rows.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint), trigger).start()


def start_line_ingest(spark: SparkSession, watch_dir: str, sink_dir: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Ingest lines ``(path, line_no, value)`` into ``sink_dir/lines``; non-UTF-8 files into ``sink_dir/rejects``."""
    def write_batch(lines: DataFrame, rejects: DataFrame, batch_id: int) -> None:
        lines.drop("offset").write.mode("overwrite").parquet(f"{sink_dir}/lines/batch_id={batch_id}")
        rejects.write.mode("overwrite").parquet(f"{sink_dir}/rejects/batch_id={batch_id}")

    return _start(stream_lines(spark, watch_dir, checkpoint), write_batch, checkpoint, trigger)


def read_ingested_lines(spark: SparkSession, sink_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sink_dir}/lines").drop("batch_id")


def start_compaction(spark: SparkSession, watch_dir: str, out_dir: str, checkpoint: str,
                     roll_bytes: int = ROLL_BYTES, roll_seconds: float = ROLL_SECONDS, poll_seconds: float = 60,
                     trigger: dict | None = None) -> StreamingQuery:
    """Write newly arrived lines as plain text files of about ``roll_bytes`` each.

    The folder is looked at every ``poll_seconds``. New files wait, over as many micro-batches as it takes, until
    together they hold ``roll_bytes`` or the first of them has waited for ``roll_seconds``; then the lines of all
    waiting files are written. The list of waiting files is kept in the checkpoint folder, one version per batch. To
    write what waits at the end of a stream, run it once more with ``roll_seconds=0``.
    """
    waiting_dir, schema = f"{checkpoint}/waiting", "path string, size long, since double"

    def write_batch(files: DataFrame, batch_id: int) -> None:
        waiting = files.select("path", "size", F.lit(time.time()).alias("since"))
        if path_exists(spark, f"{waiting_dir}/{batch_id - 1}"):
            waiting = waiting.union(spark.read.schema(schema).parquet(f"{waiting_dir}/{batch_id - 1}"))
        now = f"{waiting_dir}/{batch_id}"
        total, since = waiting.agg(F.sum("size"), F.min("since")).first()
        if total is None or (total < roll_bytes and time.time() - since < roll_seconds):
            waiting.coalesce(1).write.mode("overwrite").parquet(now)
            return
        rows = read_lines(spark, watch_dir, waiting.select("path", "size")).persist(StorageLevel.DISK_ONLY)
        try:
            lines, rejects = lines_and_rejects(rows)
            (lines.select("value").repartition(max(1, math.ceil(total / roll_bytes))).write.mode("overwrite")
             .text(f"{out_dir}/batch_id={batch_id}"))
            rejects.write.mode("overwrite").parquet(f"{out_dir}_rejects/batch_id={batch_id}")
        finally:
            rows.unpersist()
        waiting.limit(0).write.mode("overwrite").parquet(now)

    files = landed_files(spark, watch_dir, f"{checkpoint}/landed", wake_after=roll_seconds)
    writer = files.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger, min(poll_seconds, roll_seconds or poll_seconds)).start()


def read_compacted(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.text(out_dir, lineSep="\n").select("value")


def cell_key(path: F.Column, line_no: F.Column) -> F.Column:
    """Generated row key: a hash of the file path and line number, the same on every replay."""
    return F.sha2(F.concat_ws("\u0000", path, line_no.cast("string")), 256)


def start_cell_ingest(spark: SparkSession, watch_dir: str, store: str, checkpoint: str,
                      family: str = "main", qualifier: str = "event", trigger: dict | None = None) -> StreamingQuery:
    """Store each line event as a cell ``(row_key, family, qualifier, value)`` in the cell table at ``store``.

    Files that are not UTF-8 are listed in ``<store>_rejects``.
    """
    def write_batch(lines: DataFrame, rejects: DataFrame, batch_id: int) -> None:
        cells = lines.select(cell_key(F.col("path"), F.col("line_no")).alias("row_key"),
                             F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"), "value")
        cells.write.mode("overwrite").parquet(f"{store}/batch_id={batch_id}")
        rejects.write.mode("overwrite").parquet(f"{store}_rejects/batch_id={batch_id}")

    return _start(stream_lines(spark, watch_dir, checkpoint), write_batch, checkpoint, trigger)


def read_stream_cells(spark: SparkSession, store: str) -> DataFrame:
    """Cell table content: one cell per key, the latest batch's value winning."""
    cells = spark.read.parquet(store)
    return (cells.groupBy("row_key", "family", "qualifier")
            .agg(F.max_by("value", "batch_id").alias("value")))


def start_fan_out(spark: SparkSession, watch_dir: str, files_out: str, topic: str, topic_out: str,
                  checkpoint_root: str, trigger: dict | None = None,
                  kafka_servers: str | None = None) -> list[StreamingQuery]:
    """Copy the line stream both to plain text files and to a message topic, each sink with its own checkpoint.

    With ``kafka_servers`` the topic is a Kafka topic (``key`` = file path,
    ``value`` = line); without, the topic is an append-only Parquet log of
    ``(key, value, topic)`` records at ``topic_out``. Both sinks commit
    through their checkpoints, so each restarts without loss or repeats.
    A third query lists files that are not UTF-8 in ``<files_out>_rejects``.
    """
    def stream_of(sink: str) -> tuple[DataFrame, DataFrame]:
        return lines_and_rejects(stream_lines(spark, watch_dir, f"{checkpoint_root}/{sink}"))

    to_files = stream_of("files")[0].select("value").writeStream.format("text").option("path", files_out) \
        .option("checkpointLocation", f"{checkpoint_root}/files")
    records = stream_of("topic")[0].select(F.col("path").alias("key"), "value", F.lit(topic).alias("topic"))
    if kafka_servers:
        to_topic = records.writeStream.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
    else:
        to_topic = records.writeStream.format("parquet").option("path", topic_out)
    to_topic = to_topic.option("checkpointLocation", f"{checkpoint_root}/topic")
    to_rejects = stream_of("rejects")[1].writeStream.format("parquet").option("path", f"{files_out}_rejects") \
        .option("checkpointLocation", f"{checkpoint_root}/rejects")
    return [_trigger(to_files, trigger).start(), _trigger(to_topic, trigger).start(), _trigger(to_rejects, trigger).start()]


def start_positions(spark: SparkSession, watch_dir: str, table: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Keep the latest known position of each vehicle, as changes in the table folder ``table``.

    The greatest reading of each vehicle is kept as state without a time limit, so a file may come however late: it
    changes a position only if its reading is the newest. Each micro-batch writes the vehicles that it changed.
    """
    def write_batch(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    lines, _rejects = lines_and_rejects(stream_lines(spark, watch_dir, checkpoint))
    latest = latest_position(readings(lines))
    writer = latest.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def read_positions(spark: SparkSession, table: str) -> DataFrame:
    """``(vehicle_id, seen_at, x, y)``: the current position of each vehicle."""
    return latest_position(spark.read.parquet(table))
