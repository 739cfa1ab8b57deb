"""Current state of every claim, and running intake counts, from the movement feed as a stream.

Movements may arrive in any order and repeat. The stream runs the same aggregate as
the batch ingest (one maximum per claim) in update mode: Spark keeps the current
movement of each claim in its state store, and every micro-batch gives the present
rows of the claims it touched. Each batch writes them to a folder named by the batch
id, overwriting it, so a batch replayed after a restart writes the same rows again.
Every few batches the whole table is written as a snapshot, so readers open one
snapshot and the few batches after it however long the feed has run. Intake is
counted from the current table, hence each claim counts once.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actuaria.plans.ingest import OPEN_STATUS, current_claims
from actuaria.session import run_folder
from actuaria.sources.tables import SCHEMAS, table_path

SNAPSHOT_EVERY = 20  # batches


def movement_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The claim movement table, on any file system, read as a file stream."""
    reader = spark.readStream.schema(SCHEMAS["siniestros"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, "siniestros"))
    found = table.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(table)  # a missing table fails here
    if found.isDirectory():
        return reader.parquet(table.toString())
    # A stream reads folders, so take the table's own and keep only its file.
    return reader.option("pathGlobFilter", table.getName()).parquet(table.getParent().toString())


def write_batch(store: str, snapshot_every: int) -> Callable[[DataFrame, int], None]:
    """A writer of micro-batches into ``store``; every ``snapshot_every`` batches it adds a snapshot of the whole table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        folder = os.path.join(store, "current")
        batch.write.mode("overwrite").parquet(os.path.join(folder, "kind=changes", f"batch_id={batch_id}"))
        if batch_id % snapshot_every == snapshot_every - 1:
            read_current(batch.sparkSession, store, before=batch_id + 1) \
                .write.mode("overwrite").parquet(os.path.join(folder, "kind=snapshot", f"batch_id={batch_id}"))
    return write


def run_claim_feed(spark: SparkSession, data_dir: str, store: str, max_files_per_trigger: int | None = None,
                   stop_after_batches: int | None = None, snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Process every available movement into ``store`` (resumable from its checkpoint)."""
    current = current_claims(movement_stream(spark, data_dir, max_files_per_trigger))
    query = (current.writeStream.outputMode("update").foreachBatch(write_batch(store, snapshot_every))
             .option("checkpointLocation", os.path.join(store, "_checkpoint"))
             .trigger(availableNow=True).start())
    if stop_after_batches is None:
        query.awaitTermination()
        return
    while query.isActive and (query.lastProgress is None or query.lastProgress.get("batchId", -1) + 1 < stop_after_batches):
        time.sleep(0.2)
    query.stop()


def last_batch(written: Callable[[int], bool]) -> int:
    """The highest batch id for which ``written`` holds. Ids start at 0 and have no gaps, so a few probes find it."""
    above = 1
    while written(above):
        above *= 2
    below = above // 2
    while above - below > 1:
        middle = (below + above) // 2
        below, above = (middle, above) if written(middle) else (below, middle)
    return below


def read_current(spark: SparkSession, store: str, before: int | None = None) -> DataFrame:
    """The current-claims table: for each claim the row written by its latest batch.

    Opens the last snapshot that a later batch followed (an earlier one may still be
    in writing) and the changes after it, by their own paths: older folders are neither
    listed nor read. ``before`` leaves out that batch and later ones.
    """
    root = os.path.join(store, "current")
    files = spark._jvm.org.apache.hadoop.fs.Path(root).getFileSystem(spark._jsc.hadoopConfiguration())
    folder = lambda kind, batch_id: os.path.join(root, f"kind={kind}", f"batch_id={batch_id}")
    written = lambda kind, batch_id: files.exists(spark._jvm.org.apache.hadoop.fs.Path(folder(kind, batch_id)))

    last = last_batch(lambda batch_id: written("changes", batch_id)) if before is None else before - 1
    start = next((i for i in range(last - 1, -1, -1) if written("snapshot", i)), None)
    paths = [folder("changes", i) for i in range(0 if start is None else start + 1, last + 1)]
    if start is not None:
        paths.append(folder("snapshot", start))
    log = spark.read.option("basePath", root).parquet(*paths)
    row = F.struct(*[c for c in log.columns if c not in ("kind", "batch_id")])
    return log.groupBy("id_siniestro").agg(F.max_by(row, "batch_id").alias("r")).select("r.*")


def intake_counts(current: DataFrame) -> DataFrame:
    """Claims, open claims and claimed amount per line and report month."""
    return current.groupBy("ramo", F.trunc("fecha_reporte", "month").alias("mes_reporte")).agg(
        F.count(F.lit(1)).alias("siniestros"), F.count_if(F.col("status_siniestro") == OPEN_STATUS).alias("abiertos"),
        F.coalesce(F.sum("monto_reclamado"), F.lit(0.0)).alias("monto_reclamado"))


CURRENT_COLUMNS = ["id_siniestro", "id_poliza", "ramo", "status_siniestro", "fecha_ultimo_movimiento", "monto_pagado",
                   "monto_reservado"]


def claim_feed_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every claim maintained from the movement stream."""
    store = run_folder(spark, "claim_feed")
    run_claim_feed(spark, data_dir, store)
    return read_current(spark, store).select(CURRENT_COLUMNS)


def claim_intake_stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim intake per line and report month, each claim counted once at its current movement."""
    store = run_folder(spark, "claim_intake")
    run_claim_feed(spark, data_dir, store)
    return intake_counts(read_current(spark, store))
