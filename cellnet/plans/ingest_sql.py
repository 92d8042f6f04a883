"""Ingestion results written as plain SQL over the stored tables.

Independent statements of what the ingestion jobs produce, used to
check them. Lists are 1-based in this dialect.
"""

from __future__ import annotations

WINNING_SCANS_CTE = """
valid_scans AS (
    SELECT DISTINCT image_index, lower(trim(split, ' \t\n\r')) AS split, pixels, captured_at
    FROM digit_images
    WHERE lower(trim(split, ' \t\n\r')) IN ('train', 'test')
      AND pixels IS NOT NULL AND len(pixels) = 784
      AND list_bool_and(list_transform(pixels, lambda p: p IS NOT NULL AND p BETWEEN 0 AND 255))
),
ranked_scans AS (
    SELECT *,
           COUNT(*) OVER (PARTITION BY image_index, captured_at) AS n_at,
           RANK() OVER (PARTITION BY image_index ORDER BY captured_at DESC NULLS LAST) AS rk
    FROM valid_scans
),
winners AS (
    SELECT image_index, split, pixels, captured_at FROM ranked_scans WHERE rk = 1 AND n_at = 1
),
winner_cells AS (
    SELECT image_index, split, CAST(k // 28 AS INT) AS dim1, CAST(k % 28 AS INT) AS dim2, 0 AS channel,
           CAST(v AS DOUBLE) / 255 AS value
    FROM (
        SELECT image_index, split, UNNEST(range(0, 784)) AS k, UNNEST(pixels) AS v FROM winners
    ) t
    WHERE v <> 0
)"""

# Valid winning scans scaled to [0, 1].
IMAGE_NORMALIZE_SQL = (
    "WITH "
    + WINNING_SCANS_CTE
    + """
SELECT image_index, list_transform(pixels, lambda p: CAST(p AS DOUBLE) / 255) AS values FROM winners"""
)

# One row per non-zero pixel of each winning scan.
IMAGE_TO_SPARSE_SQL = "WITH " + WINNING_SCANS_CTE + "\nSELECT image_index, dim1, dim2, channel, value FROM winner_cells"

# The sparse image store, with the normalized split.
IMAGE_INGEST_SQL = (
    "WITH " + WINNING_SCANS_CTE + "\nSELECT image_index, split, dim1, dim2, channel, value FROM winner_cells"
)

# Channel-less rows per split.
IMAGE_SPLIT_INGEST_SQL = (
    "WITH " + WINNING_SCANS_CTE + "\nSELECT split, image_index, dim1 AS i, dim2 AS j, value FROM winner_cells"
)

CURRENT_LABELS_CTE = """
current_labels AS (
    SELECT image_index, label, labeled_at FROM (
        SELECT image_index, label, labeled_at,
               ROW_NUMBER() OVER (PARTITION BY image_index ORDER BY labeled_at DESC) AS rn
        FROM (SELECT DISTINCT image_index, label, labeled_at FROM digit_labels) d
    ) t
    WHERE rn = 1 AND label BETWEEN 0 AND 9
)"""

# The label table: latest label per image, when it is a digit.
LABEL_INGEST_SQL = "WITH " + CURRENT_LABELS_CTE + "\nSELECT image_index, label, labeled_at FROM current_labels"

# Indicator vectors of the current labels.
LABEL_ONE_HOT_SQL = (
    "WITH "
    + CURRENT_LABELS_CTE
    + """
SELECT image_index, list_transform(range(0, 10), lambda c: CASE WHEN c = label THEN 1.0 ELSE 0.0 END::DOUBLE) AS onehot
FROM current_labels"""
)

EXPORT_ROWS_CTE = """
latest_exports AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (
                   PARTITION BY model_id, layer_name, param ORDER BY exported_at DESC, export_id DESC) AS rn
        FROM model_exports
        WHERE len(values) = list_reduce(list_transform(shape, lambda d: CAST(d AS BIGINT)), lambda a, b: a * b)
    ) t WHERE rn = 1
),
export_elements AS (
    SELECT model_id, layer_name, param, shape, UNNEST(range(0, len(values))) AS n, UNNEST(values) AS v
    FROM latest_exports
),
export_rows AS (
    SELECT model_id, layer_name, param AS kind,
           CAST(n % shape[len(shape)] AS INT) AS filter_index,
           CAST(CASE len(shape) WHEN 4 THEN n // (shape[4] * shape[3] * shape[2])
                                WHEN 2 THEN n // shape[2] END AS INT) AS dim1,
           CAST(CASE WHEN len(shape) = 4 THEN (n // (shape[4] * shape[3])) % shape[2] END AS INT) AS dim2,
           CAST(CASE WHEN len(shape) = 4 THEN (n // shape[4]) % shape[3] END AS INT) AS channel,
           CAST(v AS DOUBLE) AS weight,
           len(shape) AS rank
    FROM export_elements
)"""

# Latest complete export of every array, as coordinate rows.
MODEL_EXPORT_SQL = (
    "WITH "
    + EXPORT_ROWS_CTE
    + "\nSELECT model_id, layer_name, kind, filter_index, dim1, dim2, channel, weight FROM export_rows"
)

CONV_WEIGHTS_LOAD_SQL = (
    "WITH "
    + EXPORT_ROWS_CTE
    + """
SELECT model_id, layer_name, filter_index, dim1, dim2, channel, weight FROM export_rows
WHERE kind = 'kernel' AND rank = 4"""
)

DENSE_WEIGHTS_LOAD_SQL = (
    "WITH "
    + EXPORT_ROWS_CTE
    + """
SELECT model_id, layer_name, filter_index, dim1, weight FROM export_rows WHERE kind = 'kernel' AND rank = 2"""
)

BIAS_LOAD_SQL = (
    "WITH " + EXPORT_ROWS_CTE + "\nSELECT model_id, layer_name, filter_index, weight FROM export_rows WHERE kind = 'bias'"
)

# Model 4: first write as old, later writes (latest per key) as new.
TENSOR_UPSERT_SQL = """
WITH m AS (SELECT * FROM model_weights WHERE model_id = 4),
t0 AS (SELECT MIN(written_at) AS t FROM m),
old AS (
    SELECT layer_name, kind, filter_index, dim1, dim2, channel, arg_max(CAST(weight AS DOUBLE), (written_at, CAST(weight AS DOUBLE))) AS weight
    FROM m WHERE written_at = (SELECT t FROM t0)
    GROUP BY ALL
),
new AS (
    SELECT layer_name, kind, filter_index, dim1, dim2, channel, arg_max(CAST(weight AS DOUBLE), (written_at, CAST(weight AS DOUBLE))) AS weight
    FROM m WHERE written_at > (SELECT t FROM t0)
    GROUP BY ALL
)
SELECT COALESCE(n.layer_name, o.layer_name) AS layer_name, COALESCE(n.kind, o.kind) AS kind,
       COALESCE(n.filter_index, o.filter_index) AS filter_index,
       CASE WHEN n.kind IS NOT NULL THEN n.dim1 ELSE o.dim1 END AS dim1,
       CASE WHEN n.kind IS NOT NULL THEN n.dim2 ELSE o.dim2 END AS dim2,
       CASE WHEN n.kind IS NOT NULL THEN n.channel ELSE o.channel END AS channel,
       CASE WHEN n.kind IS NOT NULL THEN n.weight ELSE o.weight END AS weight
FROM old o FULL JOIN new n
  ON o.layer_name = n.layer_name AND o.kind = n.kind AND o.filter_index = n.filter_index
 AND o.dim1 IS NOT DISTINCT FROM n.dim1 AND o.dim2 IS NOT DISTINCT FROM n.dim2
 AND o.channel IS NOT DISTINCT FROM n.channel"""

# Stored parameters (latest per key) with the exported arrays merged in.
WEIGHTS_UPSERT_SQL = (
    "WITH "
    + EXPORT_ROWS_CTE
    + """,
old AS (
    SELECT model_id, layer_name, kind, filter_index, dim1, dim2, channel,
           arg_max(CAST(weight AS DOUBLE), (written_at, CAST(weight AS DOUBLE))) AS weight
    FROM model_weights GROUP BY ALL
),
tagged AS (
    SELECT model_id, layer_name, kind, filter_index, dim1, dim2, channel, weight, 0 AS src FROM old
    UNION ALL
    SELECT model_id, layer_name, kind, filter_index, dim1, dim2, channel, weight, 1 AS src FROM export_rows
)
SELECT model_id, layer_name, kind, filter_index, dim1, dim2, channel, arg_max(weight, src) AS weight
FROM tagged GROUP BY model_id, layer_name, kind, filter_index, dim1, dim2, channel"""
)
