"""Streaming sinks: whole-result snapshots, appends and per-key update logs."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.sinks.versions import Publisher, current_version, exists

BatchWriter = Callable[[DataFrame, int], object]

FILE_FORMATS = {"parquet", "json", "csv", "orc", "text"}
BATCH_COLUMN = "batch_id"


@dataclass
class SinkSpec:
    """Where a streaming query writes and keeps its progress.

    ``path`` is the target for file formats (``fmt`` such as parquet or
    json); other formats (such as ``mongodb``) take their target from
    ``options``. ``checkpoint`` holds offsets and state and must be unique
    to one query.
    """

    checkpoint: str
    path: str | None = None
    fmt: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    keys: tuple[str, ...] = ()

    def write_options(self) -> dict[str, str]:
        """Options for one write; with ``keys``, a MongoDB target upserts on them."""
        opts = dict(self.options)
        if self.keys and self.fmt == "mongodb":
            opts.setdefault("operationType", "replace")
            opts.setdefault("idFieldList", ",".join(self.keys))
            opts.setdefault("upsertDocument", "true")
        return opts


def _trigger(writer, trigger: Mapping[str, object] | None):
    return writer.trigger(**dict(trigger)) if trigger else writer


def _save(writer, sink: SinkSpec, path: str | None = None) -> None:
    writer = writer.format(sink.fmt).options(**sink.write_options())
    target = path or sink.path
    writer.save(target) if target is not None else writer.save()


def _start(df: DataFrame, mode: str, write: BatchWriter, sink: SinkSpec, trigger: Mapping[str, object] | None,
           name: str | None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", sink.checkpoint)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start()


def _snapshot_writer(sink: SinkSpec) -> BatchWriter:
    """Replaces the target by each batch: as a new version for files, by an overwrite for databases."""
    if sink.fmt not in FILE_FORMATS:
        return lambda batch, epoch: _save(batch.write.mode("overwrite"), sink)
    publisher = Publisher(sink.path)
    return lambda batch, epoch: publisher.publish(batch.sparkSession, lambda folder: _save(batch.write, sink, folder))


def start_snapshot(df: DataFrame, sink: SinkSpec, order: Sequence[Column] | None = None,
                   trigger: Mapping[str, object] | None = None,
                   name: str | None = None,
                   shape: Callable[[DataFrame], DataFrame] | None = None,
                   also: Sequence[SinkSpec] = ()) -> StreamingQuery:
    """Replace the whole target with the complete aggregate after each micro-batch.

    File targets get a new version per batch, which ``read_published`` finds once
    it is whole: readers never see a half-written result, and a failed write
    leaves the previous one. Replaying a batch publishes the same snapshot again.
    ``order`` sorts each snapshot (the aggregate is already small enough to
    be emitted whole). ``shape`` turns the aggregate into the delivered rows with
    operations that streams lack, such as windows over it. ``also`` names further
    targets that get the same rows from the same state; a batch counts as done
    once all targets have it.
    """
    writers = [_snapshot_writer(target) for target in (sink, *also)]

    def write(batch: DataFrame, epoch: int) -> None:
        out = shape(batch) if shape else batch
        out = out.orderBy(*order) if order else out
        if also:
            out = out.persist()
        try:
            for deliver in writers:
                deliver(out, epoch)
        finally:
            if also:
                out.unpersist()

    return _start(df, "complete", write, sink, trigger, name)


def start_append(df: DataFrame, sink: SinkSpec, trigger: Mapping[str, object] | None = None,
                 name: str | None = None) -> StreamingQuery:
    """Append each new row to the target.

    File formats use Spark's file sink, whose commit log makes each batch
    land exactly once. Other formats go through ``foreachBatch``; with
    ``sink.keys`` a MongoDB target replaces documents by those fields, so a
    replayed batch overwrites instead of duplicating.
    """
    writer = df.writeStream.outputMode("append").option("checkpointLocation", sink.checkpoint)
    if name:
        writer = writer.queryName(name)
    if sink.fmt in FILE_FORMATS:
        writer = writer.format(sink.fmt).options(**dict(sink.options)).option("path", sink.path)
    else:
        writer = writer.foreachBatch(lambda batch, epoch: _save(batch.write.mode("append"), sink))
    return _trigger(writer, trigger).start()


def start_updates(df: DataFrame, sink: SinkSpec, trigger: Mapping[str, object] | None = None,
                  name: str | None = None, compact_every: int = 50) -> StreamingQuery:
    """Write only the keys whose aggregate changed in each micro-batch.

    For file targets, ``read_latest`` gives the current value per key of
    ``sink.keys``. Each batch adds its changes to a log. The first batch of a
    run and every ``compact_every``-th after it merge the log into a new table
    and start a new log, so reading never touches more than that many batches.
    Unlike snapshots, the work of the other batches grows with the changes, not
    with the number of keys.
    """
    if sink.fmt not in FILE_FORMATS:
        return _start(df, "update", lambda batch, epoch: _save(batch.write.mode("append"), sink), sink, trigger, name)
    if not sink.keys:
        raise ValueError("an update log needs the keys of its rows")
    publisher, since = Publisher(sink.path), [0]

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        folder = current_version(spark, sink.path)
        if folder is None or since[0] % compact_every == 0:
            changed = batch.withColumn(BATCH_COLUMN, F.lit(epoch).cast("long"))
            merged = _latest(changed if folder is None else
                             _log_rows(spark, folder, sink.fmt).unionByName(changed, allowMissingColumns=True), sink.keys)
            publisher.publish(spark, lambda new: _save(merged.write, sink, f"{new}/table"))
        else:
            # A repeated batch adds the same values again, which changes no latest value.
            _save(batch.write.mode("append"), sink, f"{folder}/changes/{BATCH_COLUMN}={epoch}")
        since[0] += 1

    return _start(df, "update", write, sink, trigger, name)


def _log_rows(spark: SparkSession, folder: str, fmt: str) -> DataFrame:
    """The merged table of an update log, older than all batches, and the batches after it."""
    table = spark.read.format(fmt).load(f"{folder}/table").withColumn(BATCH_COLUMN, F.lit(-1).cast("long"))
    if not exists(spark, f"{folder}/changes"):
        return table
    changes = spark.read.format(fmt).load(f"{folder}/changes").withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("long"))
    return table.unionByName(changes, allowMissingColumns=True)


def _latest(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_latest"))
    return latest.select(*keys, *[F.col("_latest")[c].alias(c) for c in values])


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """Current value per key of an update log written by ``start_updates``."""
    folder = current_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no update log at {path}")
    return _latest(_log_rows(spark, folder, fmt), keys)


def run_bounded(queries: Sequence[StreamingQuery], timeout: float | None = None) -> None:
    """Wait for the queries, then stop every one of them.

    With ``timeout`` (seconds) all queries together run at most that long; without
    it, queries started with an ``availableNow`` trigger run until the input
    present at start is consumed. A query failure is raised.
    """
    deadline = time.monotonic() + (timeout or 0)
    try:
        for query in queries:
            if timeout is None:
                query.awaitTermination()
            else:
                query.awaitTermination(max(0.1, deadline - time.monotonic()))
            error = query.exception()
            if error is not None:
                raise error
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def start_fan_out(df: DataFrame, sinks: Sequence[SinkSpec], mode: str = "snapshot",
                  trigger: Mapping[str, object] | None = None) -> list[StreamingQuery]:
    """Deliver one result to several sinks, one query (and checkpoint) per sink.

    Each query keeps its own state and progress, so a slow or failed sink
    does not hold back the others. ``mode`` is ``snapshot``, ``append`` or
    ``updates``.
    """
    start = {"snapshot": start_snapshot, "append": start_append, "updates": start_updates}[mode]
    return [start(df, sink, trigger=trigger) for sink in sinks]


def compact_updates(spark: SparkSession, path: str, keys: Sequence[str], target: str,
                    fmt: str = "parquet") -> DataFrame:
    """Write the current value per key of an update log as a table at ``target``
    and return it; readers can then start from the table instead of replaying
    every micro-batch folder. The log itself is left in place."""
    read_latest(spark, path, keys, fmt).write.mode("overwrite").format(fmt).save(target)
    return spark.read.format(fmt).load(target)
