"""Layers over whole images give the cells of the relational layers, without a row per cell and tap."""

import pytest
from pyspark.sql import functions as F

from cellnet.operators.cells import clean_cells, gathered_cells
from cellnet.operators.image_maps import scattered
from cellnet.operators import layers as L
from cellnet.plans.scoring import forward_stages, load_scoring_inputs


@pytest.mark.parametrize("mode", [L.SPARSE, L.DENSE])
def test_every_layer_equals_the_relational_one(spark, sf0001, mode):
    inputs = load_scoring_inputs(spark, sf0001)
    cells = inputs.cells.where(F.col("image_index") < 40).localCheckpoint()
    ids = inputs.image_ids.where(F.col("image_index") < 40) if mode == L.DENSE else None
    model = inputs.model.without_filters("conv2d", [1, 2])
    whole = forward_stages(cells, model, mode, ids)
    relational = forward_stages(cells, model, mode, ids, keep=lambda stage: stage.output.frame.localCheckpoint())
    for one, other in zip(whole[1:], relational[1:]):
        got, expected = ({tuple(r)[:-1]: r.value for r in s.output.frame.collect()} for s in (one, other))
        # Rounding may put a cell on either side of the background.
        assert all(abs(got.get(k, expected.get(k)) - expected.get(k, got.get(k))) < 1e-9 for k in got.keys() | expected)
        assert len(got.keys() ^ expected.keys()) <= (0 if mode == L.SPARSE else len(expected) // 100)


def test_scoring_makes_no_row_per_cell_and_tap(spark, sf0001):
    inputs = load_scoring_inputs(spark, sf0001)
    logits = forward_stages(inputs.cells, inputs.model)[-1].output.frame
    assert "Generate" not in logits._jdf.queryExecution().executedPlan().toString()


def test_cells_move_once_gathered_by_image(spark):
    rows = [(1, 0, 3, 0, 0.5)] * 3 + [(1, 0, 3, 0, 0.25), (1, 27, 27, 0, 1.0), (2, 5, 5, 0, 0.0), (3, 28, 0, 0, 0.5)]
    raw = spark.createDataFrame(rows, "image_index long, dim1 int, dim2 int, channel int, value float")
    images = gathered_cells(raw, int(spark.conf.get("spark.sql.shuffle.partitions")))
    assert images._jdf.queryExecution().sparkPlan().toString().count("Aggregate") == 2
    block = images.toPandas()
    values, stored = scattered(block, (28, 28, 1))
    assert block["image_index"].tolist() == [1]
    assert values[0, 0, 3, 0] == 0.75 and values[0, 27, 27, 0] == 1.0 and values.sum() == 1.75
    assert stored.sum() == 2
    cells = {tuple(row) for row in clean_cells(raw, 3).collect()}
    assert cells == {(1, 0, 3, 0, 0.75), (1, 27, 27, 0, 1.0)}
