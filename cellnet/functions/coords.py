"""Coordinate arithmetic on columns.

Images are stored row-major with channels last, so element ``k`` of a
H x W x C array sits at row ``k div (W*C)``, column ``(k div C) mod W``
and channel ``k mod C``; a flattened feature map uses the same order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(col: Column | str, divisor: int) -> Column:
    """Integer floor division that is also right for negative input."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(divisor)).cast("int")


def row_of(position: Column, width: int, channels: int = 1) -> Column:
    """Row of element ``position`` of a row-major H x W x C array."""
    return (position / F.lit(width * channels)).cast("long").cast("int")


def column_of(position: Column, width: int, channels: int = 1) -> Column:
    """Column of element ``position`` of a row-major H x W x C array."""
    return ((position / F.lit(channels)).cast("long") % F.lit(width)).cast("int")


def channel_of(position: Column, channels: int) -> Column:
    """Channel of element ``position`` of a channels-last array."""
    return (position % F.lit(channels)).cast("int")


def flat_index(dim1: Column | str, dim2: Column | str, channel: Column | str, width: int, channels: int) -> Column:
    """Channels-last linear index ``(dim1 * W + dim2) * C + channel``."""
    d1 = F.col(dim1) if isinstance(dim1, str) else dim1
    d2 = F.col(dim2) if isinstance(dim2, str) else dim2
    ch = F.col(channel) if isinstance(channel, str) else channel
    return ((d1 * F.lit(width) + d2) * F.lit(channels) + ch).cast("int")


def within(col: Column | str, size: int) -> Column:
    """``0 <= col < size`` (false for null)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c >= F.lit(0)) & (c < F.lit(size))


def is_finite_value(col: Column | str) -> Column:
    """Not null and not NaN. Spark orders NaN above every number, so
    ``NaN > 0`` is true and a NaN would otherwise survive ReLU."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c)
