"""Hand-computed cases of the layer semantics, on rows built by the tests."""

import math

import pytest
from pyspark.sql import functions as F
from cellnet.operators import layers as L
from cellnet.plans import ingest

MAP = "image_index long, dim1 int, dim2 int, channel int, value double"
KERNEL = "filter_index int, dim1 int, dim2 int, channel int, weight double"
BIAS = "filter_index int, weight double"


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_convolution_does_not_flip_the_kernel(spark):
    x = spark.createDataFrame([(1, 0, 1, 0, 1.0)], MAP)
    k = spark.createDataFrame([(0, i, j, 0, float(3 * i + j + 1)) for i in range(3) for j in range(3)], KERNEL)
    b = spark.createDataFrame([(0, 0.0)], BIAS)
    out = L.conv2d(L.Activation(x, (3, 3, 1)), k, b, filters=1).frame
    assert rows(out, "dim1", "dim2", "value") == [(0, 0, 2.0)]


def test_bias_reaches_only_cells_with_input_in_sparse_mode(spark):
    x = spark.createDataFrame([(1, 0, 0, 0, 1.0)], MAP)
    k = spark.createDataFrame([(0, i, j, 0, 1.0) for i in range(3) for j in range(3)], KERNEL)
    b = spark.createDataFrame([(0, 0.5)], BIAS)
    sparse = L.conv2d(L.Activation(x, (4, 4, 1)), k, b, filters=1).frame
    assert rows(sparse, "dim1", "dim2", "value") == [(0, 0, 1.5)]
    bg = spark.createDataFrame([(0, 0.0)], "channel int, value double")
    dense = L.conv2d(L.Activation(x, (4, 4, 1), bg), k, b, filters=1, mode=L.DENSE)
    # Stored rows differ from the background; the rest hold the background 0.5.
    assert rows(dense.frame, "dim1", "dim2", "value") == [(0, 0, 1.5)]
    assert rows(dense.background, "channel", "value") == [(0, 0.5)]


def test_relu_deletes_zero_and_negative_rows(spark):
    x = spark.createDataFrame([(1, 0, 0, 0, -1.0), (1, 0, 1, 0, 0.0), (1, 0, 2, 0, 2.0)], MAP)
    assert rows(L.relu(x), "dim2", "value") == [(2, 2.0)]


def test_odd_pool_drops_the_incomplete_last_block(spark):
    x = spark.createDataFrame([(1, 9, 9, 0, 1.0), (1, 10, 10, 0, 7.0)], MAP)
    out = L.max_pool(L.Activation(x, (11, 11, 1))).frame
    assert rows(out, "dim1", "dim2", "value") == [(4, 4, 1.0)]


def test_pool_keeps_every_channel(spark):
    x = spark.createDataFrame([(1, 0, 0, 20, 3.0)], MAP)
    out = L.max_pool(L.Activation(x, (26, 26, 8))).frame
    assert rows(out, "channel", "value") == [(20, 3.0)]


def test_flatten_is_channels_last(spark):
    x = spark.createDataFrame([(1, 2, 3, 1, 1.0)], MAP)
    out = L.flatten(L.Activation(x, (5, 5, 4))).frame
    assert rows(out, "dim1") == [(53,)]


def test_softmax_of_large_tied_logits(spark):
    z = spark.createDataFrame([(1, 0, 1000.0), (1, 1, 1000.0)], "image_index long, digit int, logit double")
    p = L.softmax(z, value="logit")
    assert rows(p, "digit", "probability") == [(0, 0.5), (1, 0.5)]
    assert rows(L.argmax(p, ties="all"), "digit") == [(0,), (1,)]
    assert rows(L.argmax(p, ties="first"), "digit") == [(0,)]


def test_products_are_widened_before_multiplying(spark):
    x = spark.createDataFrame([(1, 0, 0, 0, 4097.0)], "image_index long, dim1 int, dim2 int, channel int, value float")
    k = spark.createDataFrame([(0, 0, 0, 0, 4097.0)], "filter_index int, dim1 int, dim2 int, channel int, weight float")
    b = spark.createDataFrame([(0, 0.0)], BIAS)
    x = x.withColumn("value", F.col("value").cast("double"))
    out = L.conv2d(L.Activation(x, (1, 1, 1)), k, b, filters=1, kernel_size=1).frame
    assert rows(out, "value") == [(16785409.0,)]


def test_upsert_new_wins(spark):
    old = spark.createDataFrame([(0, 1.0), (1, 2.0)], "k int, weight double")
    new = spark.createDataFrame([(1, 5.0), (2, 7.0)], "k int, weight double")
    merged = ingest.upsert(old, new, ["k"])
    assert rows(merged, "k", "weight") == [(0, 1.0), (1, 5.0), (2, 7.0)]
    assert rows(ingest.upsert(merged, new, ["k"]), "k", "weight") == [(0, 1.0), (1, 5.0), (2, 7.0)]


def test_batch_bounds_are_inclusive(spark):
    from cellnet.operators.cells import batch_filter

    df = spark.createDataFrame([(0, 0, 0, 0, 1.0), (750, 0, 0, 0, 1.0), (751, 0, 0, 0, 1.0)], MAP)
    assert rows(batch_filter(df, 0, 750), "image_index") == [(0,), (750,)]


def test_transposing_twice_is_identity(spark):
    df = spark.createDataFrame([(1, 2, 5, 0, 0.25), (1, 7, 1, 0, 0.5)], MAP)
    assert rows(L.transpose(L.transpose(df)), "dim1", "dim2", "value") == rows(df, "dim1", "dim2", "value")


def test_one_hot_round_trip(spark):
    labels = spark.createDataFrame([(1, 3), (2, 0), (3, 9)], "image_index long, label int")
    back = ingest.from_one_hot(ingest.one_hot(labels))
    assert rows(back, "image_index", "label") == [(1, 3), (2, 0), (3, 9)]


def test_winning_scan_rules(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 1, 0, 0)
    t1 = dt.datetime(2026, 3, 2, 0, 0)
    blank = [0] * 784
    lit = [0] * 783 + [255]
    scans = spark.createDataFrame(
        [
            (1, "train", blank, t0),
            (1, " Train", lit, t1),  # later rescan wins
            (2, "test", blank, t1),
            (2, "test", lit, t1),  # two different scans at the latest time: left out
            (3, "TEST", lit, None),  # null time ranks lowest but still wins alone
            (4, "valid", lit, t0),  # bad split
            (5, "train", lit[:-1], t0),  # bad length
        ],
        "image_index long, split string, pixels array<int>, captured_at timestamp",
    )
    got = rows(ingest.winning_scans(scans), "image_index", "split")
    assert got == [(1, "train"), (3, "test")]
    reasons = rows(ingest.quarantined_scans(scans), "image_index", "reason")
    assert reasons == [(4, "bad_split"), (5, "bad_length")]


def test_label_merge_keeps_invalid_newest(spark):
    import datetime as dt

    labels = spark.createDataFrame(
        [(1, 3, dt.datetime(2026, 3, 1)), (1, 12, dt.datetime(2026, 3, 2)), (2, 4, dt.datetime(2026, 3, 1))],
        "image_index long, label int, labeled_at timestamp",
    )
    assert rows(ingest.current_labels(labels), "image_index", "label") == [(2, 4)]


def test_probabilities_sum_to_one(spark, sf0001):
    from cellnet.plans import scoring

    sums = scoring.forward_pass(spark, sf0001).groupBy("image_index").agg(F.sum("probability").alias("s"))
    assert all(math.isclose(r.s, 1.0, rel_tol=1e-12) for r in sums.collect())


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_partition_count_does_not_matter(spark, sf0001, partitions):
    from cellnet.plans import scoring
    from compare import assert_same_rows

    base = scoring.forward_pass(spark, sf0001).toPandas()
    spark.conf.set("cellnet.scoring.partitions", str(partitions))
    try:
        assert_same_rows(scoring.forward_pass(spark, sf0001), base)
    finally:
        spark.conf.unset("cellnet.scoring.partitions")


def test_filters_beyond_the_64th_exist_only_where_a_stored_weight_is_met(spark):
    x = spark.createDataFrame([(1, 0, 0, 0, 1.0)], MAP)
    k = spark.createDataFrame([(3, 0, 0, 0, 2.0), (64, 0, 0, 0, 3.0), (65, 1, 1, 0, 5.0)], KERNEL)
    b = spark.createDataFrame([(f, 1.0) for f in range(66)], BIAS)
    out = L.conv2d(L.Activation(x, (3, 3, 1)), k, b, filters=66).frame
    assert rows(out, "channel", "value") == [(3, 3.0), (64, 4.0)]
