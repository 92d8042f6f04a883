"""Streams fed file by file, out of order and across a restart, end where
the batch jobs over the whole table end."""

import os
import time
from datetime import datetime, timezone

import pyarrow.parquet as pq

from cellnet.plans import ingest_sql
from cellnet.schemas import DIGIT_IMAGES
from cellnet.streaming import jobs, jobs_sql
from compare import assert_same_rows, duckdb_frame


def _land(table, folder, name, chunks, order):
    """Write ``table`` into ``folder`` as ``chunks`` files, landing in
    ``order``, each with a later modification time than the one before."""
    size = (table.num_rows + chunks - 1) // chunks
    for n, k in enumerate(order):
        path = os.path.join(folder, f"{name}-{n:03d}.parquet")
        pq.write_table(table.slice(k * size, size), path)
        stamp = time.time() - 1000 + n
        os.utime(path, (stamp, stamp))


def test_scans_arriving_late_and_after_restart(spark, sf001, tmp_path):
    source = pq.read_table(os.path.join(sf001, "digit_images.parquet"))
    landing = tmp_path / "landing_images"
    landing.mkdir()
    # Later chunks land first, so rescans often arrive before the scans
    # they replace; the stream is stopped after the first half and resumed.
    order = [5, 4, 3, 2, 1, 0]
    size = (source.num_rows + 5) // 6
    for n, k in enumerate(order[:3]):
        pq.write_table(source.slice(k * size, size), str(landing / f"digit_images-{n:03d}.parquet"))
        os.utime(landing / f"digit_images-{n:03d}.parquet", (time.time() - 1000 + n,) * 2)
    jobs.stream_image_ingest(spark, str(landing), files=1).count()
    for n, k in enumerate(order[3:], start=3):
        pq.write_table(source.slice(k * size, size), str(landing / f"digit_images-{n:03d}.parquet"))
        os.utime(landing / f"digit_images-{n:03d}.parquet", (time.time() - 1000 + n,) * 2)
    final = jobs.stream_image_ingest(spark, str(landing), files=1)
    assert_same_rows(final, duckdb_frame(ingest_sql.IMAGE_INGEST_SQL, sf001))


def test_labels_arriving_out_of_order(spark, sf001, tmp_path):
    source = pq.read_table(os.path.join(sf001, "digit_labels.parquet"))
    landing = tmp_path / "landing_labels"
    landing.mkdir()
    _land(source, str(landing), "digit_labels", 5, [4, 2, 0, 3, 1])
    final = jobs.stream_label_upsert(spark, str(landing), files=1)
    assert_same_rows(final, duckdb_frame(ingest_sql.LABEL_INGEST_SQL, sf001))


def test_scans_days_late_are_counted_in_their_window(spark, sf001, tmp_path):
    source = pq.read_table(os.path.join(sf001, "digit_images.parquet")).sort_by("captured_at")
    _land(source, str(tmp_path), "digit_images", 6, [5, 4, 3, 2, 1, 0])
    counts = jobs.stream_window_counts(spark, str(tmp_path), files=1)
    assert_same_rows(counts, duckdb_frame(jobs_sql.STREAM_WINDOW_COUNTS_SQL, sf001))


def _scan(image, value, hour):
    return image, "train", [value] * 784, datetime(2026, 3, 2, hour, tzinfo=timezone.utc)


def test_table_folders_ties_and_blank_rescans(spark, tmp_path):
    folder = str(tmp_path / "digit_images.parquet")
    first = [_scan(1, 9, 1), _scan(2, 9, 1), _scan(3, 9, 1)]
    spark.createDataFrame(first, DIGIT_IMAGES).write.parquet(folder)
    stored = jobs.stream_image_ingest(spark, str(tmp_path), files=1)
    assert {r.image_index for r in stored.select("image_index").distinct().collect()} == {1, 2, 3}
    # Image 1 gets a second scan of the same time, image 2 a later blank one.
    spark.createDataFrame([_scan(1, 8, 1), _scan(2, 0, 2)], DIGIT_IMAGES).write.mode("append").parquet(folder)
    stored = jobs.stream_image_ingest(spark, str(tmp_path), files=1)
    assert {r.image_index for r in stored.select("image_index").distinct().collect()} == {3}
