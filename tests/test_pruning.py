"""The pruning sweeps and the upkeep of a prediction table, on small inputs."""

from pyspark.sql import functions as F
from cellnet.plans import incremental, ingest
from cellnet.plans.model import stored_model
from cellnet.plans.scoring import load_scoring_inputs, logits, predictions, score
from cellnet.session import scratch_path
from cellnet.sources import tables


def test_a_changed_model_makes_every_stored_prediction_stale(spark, sf0001):
    images = tables.digit_images(spark, sf0001)
    first, second = (stored_model(tables.model_weights(spark, sf0001), i).prepared() for i in (1, 2))
    path = scratch_path(spark, "predictions")
    table = incremental.incremental_score(spark, images, first, path)
    winners = ingest.winning_scans(images)
    assert incremental.stale_or_missing(winners, table, incremental.model_version(first)).isEmpty()
    stale = incremental.stale_or_missing(winners, table, incremental.model_version(second))
    assert stale.count() == winners.count() == table.select(F.count("image_index")).first()[0]
