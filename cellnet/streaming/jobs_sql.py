"""Final results of the streaming jobs written as plain SQL.

A stream that has consumed a whole table must end where the batch job
over that table ends; these statements state that result directly.
"""

from __future__ import annotations

from cellnet.plans.ingest_sql import CURRENT_LABELS_CTE, IMAGE_INGEST_SQL, LABEL_INGEST_SQL, WINNING_SCANS_CTE
from cellnet.plans.scoring_sql import pass_ctes

# The image store after the whole scan table has streamed in.
STREAM_IMAGE_INGEST_SQL = IMAGE_INGEST_SQL

# The label table after the whole label table has streamed in.
STREAM_LABEL_UPSERT_SQL = LABEL_INGEST_SQL

# Distinct (image, capture time) pairs of valid scans per UTC hour and split.
STREAM_WINDOW_COUNTS_SQL = (
    "WITH "
    + WINNING_SCANS_CTE
    + """
SELECT date_trunc('hour', captured_at) AS window_start, split, COUNT(*) AS scans
FROM (SELECT DISTINCT image_index, split, captured_at FROM valid_scans WHERE captured_at IS NOT NULL) t
GROUP BY date_trunc('hour', captured_at), split"""
)

_WINNER_PASS = (
    "WITH "
    + WINNING_SCANS_CTE
    + ",\ncells AS (SELECT image_index, dim1, dim2, channel, value FROM winner_cells),"
    + ",".join(pass_ctes(1, "dense", ids_sql="SELECT image_index FROM winners"))
    + """,
top1 AS (
    SELECT image_index, digit, probability FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY image_index ORDER BY probability DESC, digit ASC) AS rn
        FROM probs
    ) t WHERE rn = 1
)"""
)

# One current prediction per image with a winning scan (dense bias mode).
STREAM_SCORING_SQL = _WINNER_PASS + "\nSELECT image_index, digit, probability FROM top1"

# Daily accuracy of those predictions by UTC day of the winning capture.
STREAM_WINDOW_ACCURACY_SQL = (
    _WINNER_PASS
    + ","
    + CURRENT_LABELS_CTE
    + """
SELECT CAST(w.captured_at AS DATE) AS day, COUNT(*) AS images,
       CAST(SUM(CASE WHEN t.digit = l.label THEN 1 ELSE 0 END) AS BIGINT) AS correct,
       SUM(CASE WHEN t.digit = l.label THEN 1 ELSE 0 END) / COUNT(*) AS accuracy
FROM top1 t JOIN winners w ON w.image_index = t.image_index
JOIN current_labels l ON l.image_index = t.image_index
WHERE w.captured_at IS NOT NULL
GROUP BY CAST(w.captured_at AS DATE)"""
)
