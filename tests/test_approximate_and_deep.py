"""Approximate quantiles by their rank bounds; the vectorised deep pass
against the relational layers; CSV round trip."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellnet.operators import layers as L
from cellnet.operators.cells import clean_cells, stored_image_ids
from cellnet.plans import evaluation, ingest, layer_jobs, profiling, scoring
from cellnet.plans.model import DEEP, Model
from cellnet.sources import tables
from compare import assert_same_rows


def _within_rank(values, answer, q):
    n = len(values)
    below = int(np.sum(values <= answer))
    return abs(below - q * n) <= 0.01 * n + 1 and answer in set(values)


def test_activation_quantiles_respect_rank_bounds(spark, sf001):
    acts = {
        ch: np.sort(np.array(v))
        for ch, v in scoring.forward_stages(
            scoring.load_scoring_inputs(spark, sf001).cells, scoring.load_scoring_inputs(spark, sf001).model
        )[1]
        .output.frame.groupBy("channel")
        .agg(F.collect_list("value").alias("v"))
        .toPandas()
        .itertuples(index=False)
    }
    for r in profiling.activation_quantiles(spark, sf001).collect():
        values = acts[r.channel]
        assert r.cells == len(values)
        assert _within_rank(values, r.p50, 0.5)
        assert _within_rank(values, r.p99, 0.99)


def test_confidence_quantiles_respect_rank_bounds(spark, sf001):
    top = L.top_with_score(scoring.forward_pass(spark, sf001)).toPandas()
    for r in evaluation.confidence_quantiles(spark, sf001).collect():
        values = np.sort(top.loc[top["digit"] == r.digit, "probability"].to_numpy())
        assert r.images == len(values)
        for q, answer in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _within_rank(values, answer, q)


def test_vectorised_deep_pass_equals_relational_layers(spark, sf0001):
    raw = tables.pixel_cells(spark, sf0001)
    params = ingest.exported_parameters(tables.model_exports(spark, sf0001))
    model = Model(DEEP, params.where(F.col("model_id") == 6).drop("model_id")).prepared()
    # A handful of images keeps the relational deep pass small in a test.
    cells = clean_cells(raw, 4).where(F.col("image_index") < 12)
    ids = stored_image_ids(raw, 4).where(F.col("image_index") < 12)
    relational = scoring.probabilities(scoring.logits(cells, model, L.DENSE, ids))
    vectorised = scoring.deep_forward_pass(spark, sf0001).where(F.col("image_index") < 12)
    assert_same_rows(vectorised, relational.toPandas(), rtol=1e-9, atol=1e-12)


def test_csv_round_trip_is_exact(spark, odd, tmp_path):
    back = layer_jobs.tensor_csv_io(spark, odd, str(tmp_path / "csv"))
    original = tables.feature_dumps(spark, odd)
    assert back.exceptAll(original).count() == 0
    assert original.exceptAll(back).count() == 0
