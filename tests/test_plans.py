"""Physical plans: the scoring pass shuffles the cells once, gathered by image,
and calls Python once, for the layers; filters reach the Parquet scan."""

from cellnet.plans import scoring


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_forward_pass_has_two_cell_exchanges_and_no_python(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(scoring.forward_pass(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    image_exchanges = [
        line for line in plan.split("\n") if "Exchange hashpartitioning(" in line and "image_index#" in line
    ]
    # One exchange moves the cells, gathered by image; every layer after that
    # runs in place. The other brings each image's logits together.
    assert len(image_exchanges) == 2, image_exchanges
    assert "SortMergeJoin" not in plan
    assert plan.count("MapInPandas") == 1
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_cell_filters_reach_the_scan(spark, sf0001):
    plan = _plan(scoring.forward_pass(spark, sf0001))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line and "pixel_cells" in line][0]
    assert "PushedFilters: [IsNotNull(dim1)" in scan
    assert "ReadSchema: struct<image_index:bigint,dim1:int,dim2:int,channel:int,value:float>" in scan
