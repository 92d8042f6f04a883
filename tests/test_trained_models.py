"""The model store, batches of predictions, and jobs that train models."""

import numpy as np
import pytest
from compare import assert_same_rows, duckdb_frame
from pyspark.sql import functions as F

from cellnet.plans import batch_scoring, scoring
from cellnet.plans.batch_scoring_sql import SCORING_BY_BATCH_SQL
from cellnet.plans.model_store import claim_model_id, scoring_weights, store_model, stored_weights
from cellnet.sources import tables


def test_ids_are_unused_and_names_keep_theirs(spark, sf0001):
    given = tables.model_weights(spark, sf0001).where("model_id = 1")
    before = tables.model_weights(spark, sf0001).count()
    first = store_model(spark, sf0001, given, "copy")
    assert first > 6  # given and exported models have ids up to 6
    assert claim_model_id(spark, sf0001) != claim_model_id(spark, sf0001)
    second = store_model(spark, sf0001, given, "another copy")
    assert store_model(spark, sf0001, given.limit(10), "copy") == first
    sizes = {r.model_id: r["count"] for r in stored_weights(spark, sf0001).groupBy("model_id").count().collect()}
    assert (sizes[first], sizes[second]) == (10, given.count())
    assert tables.model_weights(spark, sf0001).count() == before
    assert scoring_weights(spark, sf0001).where(F.col("model_id") == second).count() == given.count()


def test_batches_match_sql_and_a_whole_pass(spark, sf0001, odd):
    for folder in (sf0001, odd):
        assert_same_rows(batch_scoring.scoring_by_batch(spark, folder), duckdb_frame(SCORING_BY_BATCH_SQL, folder))
    stored = batch_scoring.stored_predictions(spark, sf0001).where("digit is not null").select("image_index", "digit")
    whole = scoring.argmax_predict(spark, sf0001, ties="first")
    assert stored.exceptAll(whole).isEmpty() and whole.exceptAll(stored).isEmpty()


def test_a_batch_is_replaced_alone(spark, sf0001):
    all_rows = lambda: {r.image_index: (r.batch, r.digit) for r in batch_scoring.stored_predictions(spark, sf0001).collect()}
    batch_scoring.score_all_batches(spark, sf0001)
    before = all_rows()
    batch = min(b for b, _ in before.values())
    again = batch_scoring.score_batch(spark, sf0001, batch)
    assert again.count() == sum(b == batch for b, _ in before.values())
    assert all_rows() == before
    nothing = max(b for b, _ in before.values()) + 5
    assert batch_scoring.score_batch(spark, sf0001, nothing).count() == 0
    wrong = batch_scoring.batch_errors(spark, sf0001, batch).collect()
    assert all(before[r.image_index] == (batch, r.digit) and r.digit != r.label for r in wrong)


def test_the_id_range_reaches_the_scan(spark, sf0001):
    plan = batch_scoring.score_range(spark, sf0001, 0, 750)._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(image_index,0), LessThanOrEqual(image_index,750)" in plan
