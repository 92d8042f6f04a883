"""The parameter table that scoring reads: given models and stored ones.

Trained, pruned and retrained models are stored below the store folder, one
partition per model, in the layout of ``model_weights``. Scoring reads both
tables as one, so a stored model is scored like a given one, while the given
table is never written. A new model gets an id that no other model has; storing
under a name that exists replaces that model alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellnet.schemas import MODEL_WEIGHTS, PARAMETER_KEY
from cellnet.session import store_root
from cellnet.sources import sinks, tables

STORED_WEIGHTS = T.StructType([*MODEL_WEIGHTS.fields, T.StructField("name", T.StringType())])


def _folder(spark: SparkSession, tables_dir: str) -> str:
    return os.path.join(store_root(spark, tables_dir), "models")


def stored_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parameters of the stored models, with the name each was stored under."""
    return sinks.read_table_at(spark, _folder(spark, tables_dir), STORED_WEIGHTS)


def scoring_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parameters of all models, in the layout of ``model_weights``."""
    return tables.model_weights(spark, tables_dir).unionByName(stored_weights(spark, tables_dir).drop("name"))


def claim_model_id(spark: SparkSession, tables_dir: str) -> int:
    """The next id that no given, exported or stored model has.

    The id is claimed by creating a file, which succeeds for one job only: jobs
    that run at the same time get different ids.
    """
    ids = [t.select("model_id") for t in (scoring_weights(spark, tables_dir), tables.model_exports(spark, tables_dir))]
    model_id = (ids[0].union(ids[1]).agg(F.max("model_id")).first()[0] or 0) + 1
    while not sinks.create_marker(spark, os.path.join(_folder(spark, tables_dir), "_claimed", str(model_id))):
        model_id += 1
    return model_id


def store_model(spark: SparkSession, tables_dir: str, parameters: DataFrame, name: str) -> int:
    """Store ``parameters`` (parameter key, weight) as the model ``name``; returns its id.

    A name that is stored already keeps its id, so a job that runs again
    replaces its own model. No other model changes.
    """
    known = stored_weights(spark, tables_dir).where(F.col("name") == name).select("model_id").first()
    model_id = known.model_id if known else claim_model_id(spark, tables_dir)
    rows = parameters.select(
        *PARAMETER_KEY,
        F.col("weight").cast("float").alias("weight"),
        F.current_timestamp().alias("written_at"),
        F.lit(name).alias("name"),
    )
    sinks.write_table(rows, os.path.join(_folder(spark, tables_dir), f"model_id={model_id}"))
    return model_id
