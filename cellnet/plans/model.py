"""Network architectures and stored models.

An architecture is an immutable list of layer specifications; shapes are
worked out on the driver without running a job. A model pairs an
architecture with a parameter frame in coordinate form:

    layer_name, kind ('kernel' or 'bias'), filter_index, dim1, dim2,
    channel, weight (double)

For a convolution kernel, dim1/dim2 are the tap row and column, channel
the input channel and filter_index the output channel. For a dense
matrix, dim1 is the input unit and filter_index the output unit.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellnet.schemas import PARAMETER_KEY


@dataclass(frozen=True)
class Conv:
    name: str
    filters: int
    kernel_size: int = 3
    relu: bool = True


@dataclass(frozen=True)
class Pool:
    size: int = 2


@dataclass(frozen=True)
class Flatten:
    pass


@dataclass(frozen=True)
class Dense:
    name: str
    units: int
    relu: bool


@dataclass(frozen=True)
class Architecture:
    name: str
    input_shape: tuple[int, int, int]
    layers: tuple = field(default_factory=tuple)

    def shapes(self) -> list[tuple[int, ...]]:
        """Output shape of every layer, in order."""
        shape: tuple[int, ...] = self.input_shape
        out = []
        for layer in self.layers:
            if isinstance(layer, Conv):
                h, w, _ = shape
                shape = (h - layer.kernel_size + 1, w - layer.kernel_size + 1, layer.filters)
            elif isinstance(layer, Pool):
                h, w, c = shape
                shape = (h // layer.size, w // layer.size, c)
            elif isinstance(layer, Flatten):
                h, w, c = shape
                shape = (h * w * c,)
            elif isinstance(layer, Dense):
                shape = (layer.units,)
            out.append(shape)
        return out

    def parameter_shapes(self) -> dict[tuple[str, str], tuple[int, ...]]:
        """Shape of every parameter array, keyed by (layer_name, kind).

        Kernels are [rows][columns][in][out], dense matrices [in][out]
        and biases [out], the layout of exported arrays.
        """
        shape: tuple[int, ...] = self.input_shape
        out: dict[tuple[str, str], tuple[int, ...]] = {}
        for layer, next_shape in zip(self.layers, self.shapes()):
            if isinstance(layer, Conv):
                out[(layer.name, "kernel")] = (layer.kernel_size, layer.kernel_size, shape[2], layer.filters)
                out[(layer.name, "bias")] = (layer.filters,)
            elif isinstance(layer, Dense):
                out[(layer.name, "kernel")] = (shape[0], layer.units)
                out[(layer.name, "bias")] = (layer.units,)
            shape = next_shape
        return out

    def parameter_count(self) -> int:
        total = 0
        for dims in self.parameter_shapes().values():
            n = 1
            for d in dims:
                n *= d
            total += n
        return total

    def has_parameter(self) -> F.Column:
        """Condition on a parameter row: its coordinates lie in this network.

        Coordinates that a parameter does not have must be null.
        """
        known = F.lit(False)
        for (layer, kind), shape in self.parameter_shapes().items():
            names = {1: ["filter_index"], 2: ["dim1", "filter_index"], 4: ["dim1", "dim2", "channel", "filter_index"]}
            row = (F.col("layer_name") == layer) & (F.col("kind") == kind)
            for name in ("filter_index", "dim1", "dim2", "channel"):
                size = dict(zip(names[len(shape)], shape)).get(name)
                row &= F.col(name).isNull() if size is None else F.col(name).between(0, size - 1)
            known |= row
        return known

    @property
    def output_units(self) -> int:
        return self.shapes()[-1][0]


# The small network: conv 3x3x8 + ReLU, pool, conv 3x3x4 + ReLU, pool,
# flatten (100), dense 16 + ReLU, dense 10 (softmax applied separately).
SMALL = Architecture(
    "small",
    (28, 28, 1),
    (
        Conv("conv2d", 8),
        Pool(2),
        Conv("conv2d_1", 4),
        Pool(2),
        Flatten(),
        Dense("dense", 16, True),
        Dense("dense_1", 10, False),
    ),
)

# The deep network: conv 32, pool, conv 64, pool, conv 64, flatten (576),
# dense 64 + ReLU, dense 10.
DEEP = Architecture(
    "deep",
    (28, 28, 1),
    (
        Conv("conv2d", 32),
        Pool(2),
        Conv("conv2d_1", 64),
        Pool(2),
        Conv("conv2d_2", 64),
        Flatten(),
        Dense("dense", 64, True),
        Dense("dense_1", 10, False),
    ),
)

ARCHITECTURES = {"small": SMALL, "deep": DEEP}


def latest_parameters(weights: DataFrame, model_id: int | None = None) -> DataFrame:
    """Per parameter key, the row with the latest ``written_at``.

    Later writes replace earlier ones; exact repeats collapse. Null
    coordinates (biases, dense rows) compare equal, as grouping keys do.
    Returns the key columns and ``weight`` as a double (plus model_id
    when no single model is selected).
    """
    df = weights
    keys = list(PARAMETER_KEY)
    if model_id is not None:
        df = df.where(F.col("model_id") == model_id)
    else:
        keys = ["model_id"] + keys
    weight = F.col("weight").cast("double")
    # Ties on written_at (never expected, but seen in dirty writes) go to
    # the larger weight, so the choice does not depend on row order.
    return df.groupBy(*keys).agg(F.max_by(weight, F.struct(F.col("written_at"), weight)).alias("weight"))


@dataclass
class Model:
    """An architecture with its parameter frame.

    Call :meth:`prepared` once before scoring: it caches the parameters
    that the architecture can use. They are joined by broadcast, so their
    number is checked against the architecture's once.
    """

    architecture: Architecture
    parameters: DataFrame

    def prepared(self) -> "Model":
        used = self.parameters.where(self.architecture.has_parameter())
        params = used.select(*PARAMETER_KEY, F.col("weight").cast("double").alias("weight")).cache()
        rows, most = params.count(), self.architecture.parameter_count()
        if rows > most:
            raise ValueError(f"{rows} parameters for a network of {most}: keep one row per parameter")
        return Model(self.architecture, params)

    def _part(self, layer: str, kind: str) -> DataFrame:
        return F.broadcast(self.parameters.where((F.col("layer_name") == layer) & (F.col("kind") == kind)))

    def kernel(self, layer: str) -> DataFrame:
        """Kernel rows of ``layer``. Rows with a null coordinate address no
        input cell and are left out."""
        part = self._part(layer, "kernel").where(F.col("filter_index").isNotNull() & F.col("dim1").isNotNull())
        if self._is_conv(layer):
            part = part.where(F.col("dim2").isNotNull() & F.col("channel").isNotNull())
        return part.select("filter_index", "dim1", "dim2", "channel", "weight")

    def _is_conv(self, layer: str) -> bool:
        return any(isinstance(spec, Conv) and spec.name == layer for spec in self.architecture.layers)

    def bias(self, layer: str) -> DataFrame:
        return self._part(layer, "bias").where(F.col("filter_index").isNotNull()).select("filter_index", "weight")

    def without_filters(self, layer: str, filters: list[int]) -> "Model":
        """The same model with whole filters of ``layer`` removed.

        Nothing is renumbered or retrained; later weights that read the
        removed channels simply find no input.
        """
        return Model(self.architecture, prune_filters(self.parameters, layer, filters))


def prune_filters(parameters: DataFrame, layer: str, filters: list[int]) -> DataFrame:
    """Drop the kernel and bias rows of ``filters`` in ``layer``.

    Filter numbers and shapes are kept: the bias rows go too, or a dense
    bias mode would emit a constant plane for every removed filter.
    """
    drop = (F.col("layer_name") == layer) & F.col("filter_index").isin(list(filters))
    return parameters.where(~drop)


def stored_model(weights: DataFrame, model_id: int, architecture: Architecture = SMALL) -> Model:
    """Model ``model_id`` of a ``model_weights`` table, latest rows."""
    return Model(architecture, latest_parameters(weights, model_id))
