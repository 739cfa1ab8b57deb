"""The claim feed stream survives a stop, a restart and a replayed batch, and agrees with the batch ingest."""

import os

import pytest
from pyspark.sql import functions as F

from actuaria.plans.ingest import current_claims
from actuaria.sources.tables import load
from actuaria.streaming.claim_feed import (CURRENT_COLUMNS, intake_counts, last_batch, movement_stream, read_current,
                                           run_claim_feed, write_batch)
from tests.sqlcompare import rows


def _split_feed(spark, src_dir, dest_dir, files):
    """The movement table of ``src_dir`` rewritten as several files, so a stream sees several batches."""
    raw = spark.read.parquet(os.path.join(src_dir, "siniestros.parquet"))
    raw.repartition(files).write.parquet(os.path.join(dest_dir, "siniestros.parquet"))


def _batch_counts(current):
    return current.groupBy("ramo", F.trunc("fecha_reporte", "month").alias("mes_reporte")).agg(
        F.count(F.lit(1)).alias("siniestros"),
        F.sum(F.when(F.col("status_siniestro") == "En proceso", 1).otherwise(0)).alias("abiertos"),
        F.sum(F.coalesce(F.col("monto_reclamado"), F.lit(0.0))).alias("monto_reclamado"))


def _check_feed(spark, feed_dir, store):
    expected = current_claims(load(spark, feed_dir, "siniestros"))
    got = read_current(spark, store).select(CURRENT_COLUMNS)
    assert rows(got.toPandas()) == rows(expected.select(CURRENT_COLUMNS).toPandas())
    got_counts = rows(intake_counts(read_current(spark, store)).select("ramo", "mes_reporte", "siniestros", "abiertos",
                                                       "monto_reclamado").toPandas())
    want_counts = rows(_batch_counts(expected).select("ramo", "mes_reporte", "siniestros", "abiertos",
                                                      "monto_reclamado").toPandas())
    assert len(got_counts) == len(want_counts)
    for a, b in zip(got_counts, want_counts):
        assert a[:4] == b[:4]
        assert abs(a[4] - b[4]) <= 1e-6 * max(1.0, abs(b[4]))


@pytest.mark.parametrize("snapshot_every", [2, 20])
def test_stop_restart_and_replay_give_the_batch_result(spark, odd_dir, scratch_dir, snapshot_every):
    feed = os.path.join(scratch_dir, "feed")
    _split_feed(spark, odd_dir, feed, 4)
    store = os.path.join(scratch_dir, "store")
    run_claim_feed(spark, feed, store, max_files_per_trigger=1, stop_after_batches=2, snapshot_every=snapshot_every)
    run_claim_feed(spark, feed, store, max_files_per_trigger=1, snapshot_every=snapshot_every)
    _check_feed(spark, feed, store)
    # Forget that the last batch was committed: the restart runs it again over the same output folder.
    commits = os.path.join(store, "_checkpoint", "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    run_claim_feed(spark, feed, store, max_files_per_trigger=1, snapshot_every=snapshot_every)
    assert os.path.exists(os.path.join(commits, str(last)))
    _check_feed(spark, feed, store)


def test_other_tables_in_the_folder_are_never_read(spark, odd_dir, scratch_dir):
    spark.read.parquet(os.path.join(odd_dir, "polizas.parquet")).write.parquet(os.path.join(scratch_dir, "polizas.parquet"))
    with pytest.raises(Exception, match="siniestros"):
        movement_stream(spark, scratch_dir)
    single = movement_stream(spark, f"file:{odd_dir}")
    assert single.isStreaming


def test_last_batch_is_found_with_few_probes():
    for last in [*range(70), 1_000_000]:
        probes = []
        assert last_batch(lambda i: probes.append(i) or i <= last) == last
        assert len(probes) <= 2 * max(last, 1).bit_length() + 1


def test_reads_stay_bounded_however_long_the_feed_has_run(spark, scratch_dir):
    write = write_batch(scratch_dir, snapshot_every=5)
    for batch_id in range(43):  # each batch moves one of seven claims
        write(spark.createDataFrame([(f"S{batch_id % 7}", batch_id)], "id_siniestro string, movimiento int").coalesce(1), batch_id)
        current = read_current(spark, scratch_dir)
        folders = {os.path.dirname(f) for f in current.inputFiles()}
        assert len(folders) <= 6
        assert sum("kind=snapshot" in f for f in folders) == (batch_id > 4)
    assert sorted(r["movimiento"] for r in current.collect()) == list(range(36, 43))
