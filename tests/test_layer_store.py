"""Stored layers: reuse, versions, and wide layers in blocks."""

from cellnet.operators import layers as L
from cellnet.plans import scoring
from cellnet.plans.scoring import load_scoring_inputs
from compare import assert_same_rows


def test_blocks_of_outputs_change_nothing(spark, sf0001, monkeypatch):
    inputs = load_scoring_inputs(spark, sf0001)
    for mode in (L.SPARSE, L.DENSE):
        whole = scoring.score(inputs, mode=mode).toPandas()
        monkeypatch.setattr(L, "BLOCK", 3)
        assert_same_rows(scoring.score(inputs, mode=mode), whole)
        monkeypatch.undo()
