"""cellnet: convolutional networks as relational Spark jobs.

Images, parameters and activations are DataFrames of tensor coordinates.
Convolution, pooling, dense layers, softmax and prediction are joins,
grouped aggregates and windows that Catalyst plans and Spark runs across
a cluster. Around the layers the package provides ingestion with
validation and quarantine, parameter storage, quality checks, error
reports, filter pruning, streaming ingestion and scoring, and
data-parallel training.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
