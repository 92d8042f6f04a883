"""Training-set preparation written as plain SQL."""

from __future__ import annotations

from cellnet.plans.ingest_sql import CURRENT_LABELS_CTE, WINNING_SCANS_CTE

_ROLES = (
    "WITH "
    + WINNING_SCANS_CTE
    + ","
    + CURRENT_LABELS_CTE
    + """,
train_set AS (
    SELECT w.image_index FROM winners w JOIN current_labels l ON l.image_index = w.image_index
    WHERE w.split = 'train'
),
ranked AS (
    SELECT image_index, ROW_NUMBER() OVER (ORDER BY image_index) - 1 AS pos, COUNT(*) OVER () AS n FROM train_set
),
roles AS (
    SELECT image_index, CASE WHEN pos < FLOOR(n * (1.0 - 0.2)) THEN 'train' ELSE 'validation' END AS role FROM ranked
)"""
)

# The last 20% of labelled training images by id are held out.
VALIDATION_SPLIT_SQL = _ROLES + "\nSELECT image_index, role FROM roles"

# Training-role images in batches of 750 by id; the incomplete last batch is dropped.
MINIBATCH_ASSIGN_SQL = (
    _ROLES
    + """
SELECT image_index, CAST(pos // 750 AS BIGINT) AS batch FROM (
    SELECT image_index, ROW_NUMBER() OVER (ORDER BY image_index) - 1 AS pos, COUNT(*) OVER () AS n
    FROM roles WHERE role = 'train'
) t WHERE pos < (n // 750) * 750"""
)

# Accuracy and loss per split of model 1 over labelled winning scans (dense bias mode).
def _model_evaluate_sql() -> str:
    from cellnet.plans.scoring_sql import pass_ctes

    return (
        "WITH "
        + WINNING_SCANS_CTE
        + ","
        + CURRENT_LABELS_CTE
        + """,
labelled AS (
    SELECT w.image_index, w.split, l.label FROM winners w JOIN current_labels l ON l.image_index = w.image_index
),
cells AS (
    SELECT c.image_index, c.dim1, c.dim2, c.channel, c.value FROM winner_cells c
    WHERE c.image_index IN (SELECT image_index FROM labelled)
),"""
        + ",".join(pass_ctes(1, "dense", ids_sql="SELECT image_index FROM labelled"))
        + """,
per_image AS (
    SELECT z.image_index,
           MAX(m.m) + LN(SUM(EXP(z.value - m.m))) - SUM(CASE WHEN z.dim1 = l.label THEN z.value ELSE 0 END) AS loss,
           arg_max(z.dim1, (z.value, -z.dim1)) AS digit
    FROM logits z
    JOIN labelled l ON l.image_index = z.image_index
    JOIN (SELECT image_index, MAX(value) AS m FROM logits GROUP BY image_index) m ON m.image_index = z.image_index
    GROUP BY z.image_index
)
SELECT l.split, COUNT(*) AS images,
       AVG(CASE WHEN p.digit = l.label THEN 1.0 ELSE 0.0 END) AS accuracy,
       AVG(p.loss) AS loss
FROM labelled l JOIN per_image p ON p.image_index = l.image_index
GROUP BY l.split"""
    )


MODEL_EVALUATE_SQL = _model_evaluate_sql()
