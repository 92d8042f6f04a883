"""Single layers, reshaping operators and checks written as plain SQL."""

from __future__ import annotations

from cellnet.plans.scoring_sql import pass_ctes, with_ctes

_SPARSE = with_ctes(pass_ctes(1, "sparse"))

# Distinct rows with a non-null value outside [0, 1]; NaN is a violation.
VALUE_RANGE_CHECK_SQL = """
SELECT DISTINCT image_index, dim1, dim2, channel, CAST(value AS DOUBLE) AS value
FROM pixel_cells
WHERE value IS NOT NULL AND (isnan(value) OR value < 0 OR value > 1)"""

# Coordinates stored more than once or with a null part.
PRIMARY_KEY_CHECK_SQL = """
SELECT image_index, dim1, dim2, channel, COUNT(*) AS n
FROM pixel_cells
GROUP BY image_index, dim1, dim2, channel
HAVING COUNT(*) > 1 OR image_index IS NULL OR dim1 IS NULL OR dim2 IS NULL OR channel IS NULL"""

# Every stored row of images 0 to 750.
BATCH_FILTER_SQL = """
SELECT image_index, dim1, dim2, channel, CAST(value AS DOUBLE) AS value
FROM pixel_cells WHERE image_index BETWEEN 0 AND 750"""

# Distinct raw rows inside a 26 x 26 output shape.
BOUNDS_CROP_SQL = """
SELECT DISTINCT image_index, dim1, dim2, channel, CAST(value AS DOUBLE) AS value
FROM pixel_cells
WHERE dim1 IS NOT NULL AND dim2 IS NOT NULL AND dim1 BETWEEN 0 AND 25 AND dim2 BETWEEN 0 AND 25"""

# Clean cells with rows and columns swapped.
IMAGE_TRANSPOSE_SQL = _SPARSE + "\nSELECT image_index, dim2 AS dim1, dim1 AS dim2, channel, value FROM cells"

# Per-image profile of the stored pixel rows.
CELL_QUALITY_REPORT_SQL = """
WITH per_row AS (
    SELECT image_index, dim1, dim2, channel, value, COUNT(*) AS copies
    FROM pixel_cells GROUP BY image_index, dim1, dim2, channel, value
),
per_cell AS (
    SELECT image_index, dim1, dim2, channel, COUNT(value) AS n_values
    FROM per_row GROUP BY image_index, dim1, dim2, channel
),
conflicts AS (
    SELECT image_index, SUM(CASE WHEN n_values >= 2 THEN 1 ELSE 0 END) AS conflicts
    FROM per_cell GROUP BY image_index
)
SELECT r.image_index,
       CAST(SUM(copies) AS BIGINT) AS rows,
       CAST(COUNT(*) AS BIGINT) AS distinct_rows,
       CAST(MAX(copies) AS BIGINT) AS max_copies,
       CAST(SUM(CASE WHEN value IS NULL THEN copies ELSE 0 END) AS BIGINT) AS null_values,
       CAST(SUM(CASE WHEN value IS NOT NULL AND isnan(value) THEN copies ELSE 0 END) AS BIGINT) AS nan_values,
       CAST(SUM(CASE WHEN value IS NOT NULL AND NOT isnan(value) AND (value < 0 OR value > 1)
                     THEN copies ELSE 0 END) AS BIGINT) AS out_of_range,
       CAST(SUM(CASE WHEN dim1 IS NULL OR dim2 IS NULL OR dim1 NOT BETWEEN 0 AND 27 OR dim2 NOT BETWEEN 0 AND 27
                       OR channel IS NULL OR channel <> 0 THEN copies ELSE 0 END) AS BIGINT) AS bad_coords,
       CAST(MAX(c.conflicts) AS BIGINT) AS conflicts
FROM per_row r JOIN conflicts c ON c.image_index = r.image_index
GROUP BY r.image_index"""

# 2 x 2 max pool of stored first-layer dumps.
MAX_POOL_SQL = """
SELECT dump_id, dim1 // 2 AS dim1, dim2 // 2 AS dim2, channel, MAX(CAST(value AS DOUBLE)) AS value
FROM feature_dumps WHERE layer_name = 'conv2d' AND dim1 < 26 AND dim2 < 26
GROUP BY dump_id, dim1 // 2, dim2 // 2, channel"""

# 2 x 2 max pool of stored second-layer dumps, incomplete blocks dropped.
MAX_POOL_CROPPED_SQL = """
SELECT dump_id, dim1 // 2 AS dim1, dim2 // 2 AS dim2, channel, MAX(CAST(value AS DOUBLE)) AS value
FROM feature_dumps WHERE layer_name = 'conv2d_1' AND dim1 < 10 AND dim2 < 10
GROUP BY dump_id, dim1 // 2, dim2 // 2, channel"""

# Feature maps as written to and read back from CSV: unchanged.
TENSOR_CSV_IO_SQL = "SELECT dump_id, layer_name, dim1, dim2, channel, value FROM feature_dumps"

CONV2D_SINGLE_CHANNEL_SQL = _SPARSE + "\nSELECT image_index, dim1, dim2, channel, value FROM conv1"
CONV2D_MULTI_CHANNEL_SQL = _SPARSE + "\nSELECT image_index, dim1, dim2, channel, value FROM conv2"
CHANNEL_SLICE_SQL = _SPARSE + "\nSELECT image_index, dim1, dim2, channel, value FROM conv1 WHERE channel = 3"
LAYER_MATERIALIZE_SQL = _SPARSE + "\nSELECT image_index, dim1, dim2, channel, value FROM pool1"
FLATTEN_SQL = _SPARSE + "\nSELECT image_index, dim1, value FROM flat"
DENSE_RELU_SQL = _SPARSE + "\nSELECT image_index, dim1 AS unit, value FROM hidden"
DENSE_LOGITS_SQL = _SPARSE + "\nSELECT image_index, dim1 AS digit, value AS logit FROM logits"
SOFTMAX_DENOMINATOR_SQL = (
    _SPARSE + "\nSELECT image_index, SUM(EXP(value)) AS denominator FROM logits GROUP BY image_index"
)

# Model 1 without the conv2d kernel and bias rows of filters 1 and 2.
PRUNE_FILTERS_SQL = (
    "WITH "
    + pass_ctes(1, "sparse", keep="NOT (layer_name = 'conv2d' AND filter_index IN (1, 2))")[0]
    + "\nSELECT layer_name, kind, filter_index, dim1, dim2, channel, weight FROM params"
)
