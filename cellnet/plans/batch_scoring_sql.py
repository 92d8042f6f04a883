"""Counts per scoring batch as plain SQL."""

from __future__ import annotations

from cellnet.plans.ingest_sql import CURRENT_LABELS_CTE
from cellnet.plans.scoring_sql import pass_ctes, with_ctes

_SCORED = """
scored AS (
    SELECT i.image_index, i.image_index // 751 - CASE WHEN i.image_index % 751 < 0 THEN 1 ELSE 0 END AS batch,
           (SELECT MIN(p.digit) FROM probs p WHERE p.image_index = i.image_index AND p.probability =
               (SELECT MAX(q.probability) FROM probs q WHERE q.image_index = i.image_index)) AS digit
    FROM (SELECT DISTINCT image_index FROM pixel_cells) i
)"""

SCORING_BY_BATCH_SQL = (
    with_ctes(pass_ctes(1, "sparse"), CURRENT_LABELS_CTE, _SCORED)
    + """
SELECT s.batch, 751 * s.batch AS first_id, COUNT(*) AS images, COUNT(s.digit) AS predicted,
       COUNT(CASE WHEN s.digit IS NOT NULL THEN l.label END) AS labelled,
       COUNT(CASE WHEN s.digit <> l.label THEN 1 END) AS wrong
FROM scored s LEFT JOIN current_labels l ON l.image_index = s.image_index
GROUP BY s.batch"""
)
