"""Streaming jobs end where the batch jobs over the whole table end."""

import pytest

from cellnet.streaming import jobs, jobs_sql
from compare import assert_same_rows, duckdb_frame

CASES = {
    "stream_image_ingest": (jobs.stream_image_ingest, jobs_sql.STREAM_IMAGE_INGEST_SQL),
    "stream_label_upsert": (jobs.stream_label_upsert, jobs_sql.STREAM_LABEL_UPSERT_SQL),
    "stream_window_counts": (jobs.stream_window_counts, jobs_sql.STREAM_WINDOW_COUNTS_SQL),
    "stream_scoring": (jobs.stream_scoring, jobs_sql.STREAM_SCORING_SQL),
    "stream_window_accuracy": (jobs.stream_window_accuracy, jobs_sql.STREAM_WINDOW_ACCURACY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_batch_result(spark, odd, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), duckdb_frame(sql, odd))


def test_rerun_after_completion_changes_nothing(spark, odd):
    first = jobs.stream_image_ingest(spark, odd).toPandas()
    again = jobs.stream_image_ingest(spark, odd)
    assert_same_rows(again, first)
