"""Evaluation, reports, pruning comparisons and profiles as plain SQL."""

from __future__ import annotations

from cellnet.plans.ingest_sql import CURRENT_LABELS_CTE, WINNING_SCANS_CTE
from cellnet.plans.scoring_sql import FORWARD_PASS_SQL, pass_ctes, with_ctes

_EVAL = """
eval_set AS (
    SELECT image_index, label FROM current_labels
    WHERE image_index IN (SELECT image_index FROM pixel_cells)
),
top1 AS (
    SELECT image_index, digit, probability FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY image_index ORDER BY probability DESC, digit ASC) AS rn
        FROM probs
    ) t WHERE rn = 1
),
labelled AS (
    SELECT e.image_index, e.label, t.digit, t.probability
    FROM eval_set e LEFT JOIN top1 t ON t.image_index = e.image_index
)"""

_BASE = with_ctes(pass_ctes(1, "sparse"), CURRENT_LABELS_CTE, _EVAL)

# One row: evaluated images, correct, accuracy (images without a prediction are wrong).
ACCURACY_SQL = (
    _BASE
    + """
SELECT COUNT(*) AS images,
       CAST(COALESCE(SUM(CASE WHEN digit = label THEN 1 ELSE 0 END), 0) AS BIGINT) AS correct,
       CASE WHEN COUNT(*) > 0
            THEN COALESCE(SUM(CASE WHEN digit = label THEN 1 ELSE 0 END), 0) / COUNT(*) END AS accuracy
FROM labelled"""
)

PER_CLASS_ACCURACY_SQL = (
    _BASE
    + """
SELECT label, COUNT(*) AS images,
       CAST(SUM(CASE WHEN digit = label THEN 1 ELSE 0 END) AS BIGINT) AS correct,
       SUM(CASE WHEN digit = label THEN 1 ELSE 0 END) / COUNT(*) AS accuracy
FROM labelled GROUP BY label"""
)

CONFUSION_MATRIX_SQL = _BASE + "\nSELECT label, digit, COUNT(*) AS n FROM labelled GROUP BY label, digit"

_PREDICTED = """
predicted AS (
    SELECT image_index, digit FROM (
        SELECT image_index, digit, probability, MAX(probability) OVER (PARTITION BY image_index) AS top FROM probs
    ) t WHERE probability = top
)"""

PREDICTION_CLASS_COUNTS_SQL = (
    with_ctes(pass_ctes(1, "sparse"), _PREDICTED)
    + "\nSELECT digit, COUNT(DISTINCT image_index) AS images FROM predicted GROUP BY digit"
)

TOP_CONFIDENT_ERRORS_SQL = (
    _BASE
    + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY probability DESC, image_index ASC) AS INT) AS rank,
       image_index, digit, label, probability
FROM labelled WHERE digit IS NOT NULL AND digit <> label
ORDER BY probability DESC, image_index ASC
LIMIT 100"""
)

VANISHED_IMAGES_SQL = (
    _BASE
    + """
SELECT e.image_index, e.label,
       CASE WHEN e.image_index IN (SELECT image_index FROM cells) THEN 'no_logits' ELSE 'no_clean_cells' END AS reason
FROM eval_set e
WHERE e.image_index NOT IN (SELECT image_index FROM logits)"""
)

NEAR_TIE_PREDICTIONS_SQL = (
    with_ctes(pass_ctes(1, "sparse"))
    + """
SELECT image_index, top_digit, second_digit, gap FROM (
    SELECT image_index,
           MAX(CASE WHEN rn = 1 THEN digit END) AS top_digit,
           MAX(CASE WHEN rn = 2 THEN digit END) AS second_digit,
           MAX(CASE WHEN rn = 1 THEN probability END) - MAX(CASE WHEN rn = 2 THEN probability END) AS gap
    FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY image_index ORDER BY probability DESC, digit ASC) AS rn FROM probs
    ) t GROUP BY image_index
) u WHERE second_digit IS NOT NULL AND gap < 1e-6"""
)

_DENSE_LOSSES = """
dense_losses AS (
    SELECT z.image_index, e.label,
           MAX(m.m) + LN(SUM(EXP(z.value - m.m)))
             - SUM(CASE WHEN z.dim1 = e.label THEN z.value ELSE 0 END) AS loss
    FROM logits z
    JOIN eval_set e ON e.image_index = z.image_index
    JOIN (SELECT image_index, MAX(value) AS m FROM logits GROUP BY image_index) m ON m.image_index = z.image_index
    GROUP BY z.image_index, e.label
)"""

_DENSE_BASE = with_ctes(pass_ctes(1, "dense"), CURRENT_LABELS_CTE, _EVAL, _DENSE_LOSSES)

PER_IMAGE_LOSS_SQL = _DENSE_BASE + "\nSELECT image_index, label, loss FROM dense_losses"
CROSS_ENTROPY_SQL = _DENSE_BASE + "\nSELECT COUNT(*) AS images, AVG(loss) AS loss FROM dense_losses"

LABEL_DISTRIBUTION_SQL = (
    "WITH " + CURRENT_LABELS_CTE + "\nSELECT label, COUNT(*) AS images FROM current_labels GROUP BY label"
)

LABEL_CONFLICTS_SQL = """
SELECT image_index, COUNT(*) AS versions, arg_min_null(label, labeled_at) AS first_label,
       arg_max_null(label, labeled_at) AS last_label
FROM (SELECT DISTINCT image_index, label, labeled_at FROM digit_labels) d
GROUP BY image_index HAVING COUNT(DISTINCT labeled_at) >= 2"""

ORPHAN_LABELS_SQL = (
    "WITH "
    + CURRENT_LABELS_CTE
    + """
SELECT image_index, label FROM current_labels
WHERE image_index NOT IN (SELECT image_index FROM digit_images)
  AND image_index NOT IN (SELECT image_index FROM pixel_cells)"""
)

UNLABELED_IMAGES_SQL = (
    "WITH "
    + WINNING_SCANS_CTE
    + ","
    + CURRENT_LABELS_CTE
    + """
SELECT image_index, source FROM (
    SELECT image_index, 'digit_images' AS source FROM winners
    UNION ALL
    SELECT DISTINCT image_index, 'pixel_cells' AS source FROM pixel_cells
) s WHERE image_index NOT IN (SELECT image_index FROM current_labels)"""
)

IMAGE_STATS_SQL = (
    "WITH "
    + WINNING_SCANS_CTE
    + """
SELECT w.image_index, w.split,
       CAST(len(list_filter(w.pixels, lambda p: p <> 0)) AS INT) AS pixels_on,
       list_sum(list_transform(w.pixels, lambda p: CAST(p AS DOUBLE) / 255)) / 784 AS mean_value,
       b.top, b.bottom, b.left, b.right
FROM winners w LEFT JOIN (
    SELECT image_index, MIN(dim1) AS top, MAX(dim1) AS bottom, MIN(dim2) AS "left", MAX(dim2) AS "right"
    FROM winner_cells GROUP BY image_index
) b ON b.image_index = w.image_index"""
)

CONFIDENCE_QUANTILE_COUNTS_SQL = (
    with_ctes(pass_ctes(1, "sparse"), CURRENT_LABELS_CTE, _EVAL)
    + "\nSELECT digit, COUNT(*) AS images FROM top1 GROUP BY digit"
)

LAYER_SPARSITY_PROFILE_SQL = (
    with_ctes(pass_ctes(1, "sparse"))
    + """
SELECT * FROM (
    SELECT 0 AS step, 'input' AS layer, COUNT(*) AS cells, COUNT(DISTINCT image_index) AS images FROM cells
    UNION ALL SELECT 1, 'conv2d', COUNT(*), COUNT(DISTINCT image_index) FROM conv1
    UNION ALL SELECT 2, 'pool_1', COUNT(*), COUNT(DISTINCT image_index) FROM pool1
    UNION ALL SELECT 3, 'conv2d_1', COUNT(*), COUNT(DISTINCT image_index) FROM conv2
    UNION ALL SELECT 4, 'pool_2', COUNT(*), COUNT(DISTINCT image_index) FROM pool2
    UNION ALL SELECT 5, 'flatten', COUNT(*), COUNT(DISTINCT image_index) FROM flat
    UNION ALL SELECT 6, 'dense', COUNT(*), COUNT(DISTINCT image_index) FROM hidden
    UNION ALL SELECT 7, 'dense_1', COUNT(*), COUNT(DISTINCT image_index) FROM logits
) t"""
)

CHANNEL_ACTIVATION_STATS_SQL = (
    with_ctes(pass_ctes(1, "sparse"))
    + """
SELECT layer, channel, COUNT(*) AS cells, COUNT(DISTINCT image_index) AS images,
       MAX(value) AS max_value, AVG(value) AS mean_value
FROM (
    SELECT 'conv2d' AS layer, image_index, channel, value FROM conv1
    UNION ALL SELECT 'conv2d_1', image_index, channel, value FROM conv2
) t GROUP BY layer, channel"""
)

_PRUNED = "NOT (layer_name = 'conv2d' AND filter_index IN (1, 2))"

PRUNED_FORWARD_PASS_SQL = (
    with_ctes(pass_ctes(1, "sparse", p="pr_", keep=_PRUNED)) + "\nSELECT image_index, digit, probability FROM pr_probs"
)


def _top_all(p: str) -> str:
    return f"""
{p}predicted AS (
    SELECT image_index, digit FROM (
        SELECT image_index, digit, probability, MAX(probability) OVER (PARTITION BY image_index) AS top
        FROM {p}probs
    ) t WHERE probability = top
)"""


def _top_first(p: str) -> str:
    return f"""
{p}first AS (
    SELECT image_index, digit FROM (
        SELECT image_index, digit,
               ROW_NUMBER() OVER (PARTITION BY image_index ORDER BY probability DESC, digit ASC) AS rn
        FROM {p}probs
    ) t WHERE rn = 1
)"""


MODEL_DISAGREEMENT_SQL = (
    with_ctes(
        pass_ctes(1, "sparse"),
        pass_ctes(1, "sparse", p="pr_", keep=_PRUNED),
        CURRENT_LABELS_CTE,
        _top_all(""),
        _top_all("pr_"),
    )
    + """
SELECT a.image_index, a.digit AS output_0, b.digit AS output_1, l.label
FROM predicted a
JOIN pr_predicted b ON b.image_index = a.image_index
JOIN current_labels l ON l.image_index = a.image_index
WHERE a.digit <> b.digit"""
)

BIAS_MODE_DISAGREEMENT_SQL = (
    with_ctes(pass_ctes(1, "sparse"), pass_ctes(1, "dense", p="dn_"), _top_first(""), _top_first("dn_"))
    + """
SELECT a.image_index, a.digit AS sparse_digit, b.digit AS dense_digit
FROM first a JOIN dn_first b ON b.image_index = a.image_index
WHERE a.digit <> b.digit"""
)


def _sets(p: str) -> str:
    return f"""
{p}sets AS (SELECT image_index, list_sort(list(digit)) AS s FROM {p}predicted GROUP BY image_index)"""


def _filter_prune_sweep_sql(filters: int = 8) -> str:
    groups: list = [pass_ctes(1, "sparse"), _top_all(""), _sets("")]
    selects = []
    for f in range(filters):
        p = f"f{f}_"
        groups += [
            pass_ctes(1, "sparse", p=p, keep=f"NOT (layer_name = 'conv2d' AND filter_index = {f})"),
            _top_all(p),
            _sets(p),
        ]
        selects.append(
            f"SELECT {f} AS filter_index, COUNT(*) AS changed FROM sets a FULL JOIN {p}sets b "
            f"ON a.image_index = b.image_index WHERE a.s IS DISTINCT FROM b.s"
        )
    return with_ctes(*groups) + "\nSELECT CAST(filter_index AS INT) AS filter_index, changed FROM (\n" + "\nUNION ALL\n".join(selects) + "\n) t"


# Images whose set of top digits changes when one first-layer filter is pruned.
FILTER_PRUNE_SWEEP_SQL = _filter_prune_sweep_sql(8)

_MERGED_MODEL_2 = """
SELECT layer_name, kind, filter_index, dim1, dim2, channel, arg_max(weight, src) AS weight FROM (
    SELECT layer_name, kind, filter_index, dim1, dim2, channel,
           arg_max(CAST(weight AS DOUBLE), (written_at, CAST(weight AS DOUBLE))) AS weight, 0 AS src
    FROM model_weights WHERE model_id = 2 GROUP BY ALL
    UNION ALL
    SELECT layer_name, kind, filter_index, dim1, dim2, channel, weight, 1 AS src FROM export_rows WHERE model_id = 2
) t GROUP BY layer_name, kind, filter_index, dim1, dim2, channel"""


def _model_version_disagreement_sql() -> str:
    from cellnet.plans.ingest_sql import EXPORT_ROWS_CTE

    return (
        with_ctes(
            EXPORT_ROWS_CTE,
            pass_ctes(2, "sparse"),
            pass_ctes(2, "sparse", p="nw_", params_sql=_MERGED_MODEL_2),
            _top_first(""),
            _top_first("nw_"),
        )
        + """
SELECT COALESCE(a.image_index, b.image_index) AS image_index, a.digit AS old_digit, b.digit AS new_digit
FROM first a FULL JOIN nw_first b ON a.image_index = b.image_index
WHERE a.digit IS DISTINCT FROM b.digit"""
    )


# Images whose top digit changes when the newest export of model 2 is merged in.
MODEL_VERSION_DISAGREEMENT_SQL = _model_version_disagreement_sql()


def _model_completeness_sql() -> str:
    from cellnet.plans.model import ARCHITECTURES

    values = []
    for arch_name, arch in ARCHITECTURES.items():
        for (layer, kind), dims in arch.parameter_shapes().items():
            expected = 1
            for d in dims:
                expected *= d
            if len(dims) == 4:
                d1, d2, ch, f = dims[0], dims[1], dims[2], dims[3]
            elif len(dims) == 2:
                d1, d2, ch, f = dims[0], "NULL", "NULL", dims[1]
            else:
                d1, d2, ch, f = "NULL", "NULL", "NULL", dims[0]
            values.append(f"('{arch_name}', '{layer}', '{kind}', {len(dims)}, {d1}, {d2}, {ch}, {f}, {expected})")
    spec = ",\n        ".join(values)
    return f"""
WITH keys AS (SELECT DISTINCT model_id, layer_name, kind, filter_index, dim1, dim2, channel FROM model_weights),
arch AS (
    SELECT model_id, CASE WHEN bool_or(layer_name = 'conv2d_2') THEN 'deep' ELSE 'small' END AS architecture
    FROM keys GROUP BY model_id
),
spec(architecture, layer_name, kind, rank, max_dim1, max_dim2, max_channel, max_filter, expected) AS (
    VALUES
        {spec}
),
tagged AS (
    SELECT k.*, s.expected,
           CASE WHEN s.rank IS NULL THEN 0
                WHEN k.filter_index IS NULL OR k.filter_index < 0 OR k.filter_index >= s.max_filter THEN 0
                WHEN s.rank = 4 AND k.dim1 BETWEEN 0 AND s.max_dim1 - 1 AND k.dim2 BETWEEN 0 AND s.max_dim2 - 1
                     AND k.channel BETWEEN 0 AND s.max_channel - 1 THEN 1
                WHEN s.rank = 2 AND k.dim1 BETWEEN 0 AND s.max_dim1 - 1 AND k.dim2 IS NULL AND k.channel IS NULL THEN 1
                WHEN s.rank = 1 AND k.dim1 IS NULL AND k.dim2 IS NULL AND k.channel IS NULL THEN 1
                ELSE 0 END AS inside
    FROM keys k JOIN arch a ON a.model_id = k.model_id
    LEFT JOIN spec s ON s.architecture = a.architecture AND s.layer_name = k.layer_name AND s.kind = k.kind
)
SELECT model_id, layer_name, kind, CAST(COALESCE(MAX(expected), 0) AS BIGINT) AS expected,
       CAST(SUM(inside) AS BIGINT) AS present,
       CAST(COALESCE(MAX(expected), 0) - SUM(inside) AS BIGINT) AS missing,
       CAST(SUM(1 - inside) AS BIGINT) AS extra
FROM tagged GROUP BY model_id, layer_name, kind"""


# Expected, present, missing and extra parameter keys per model layer.
MODEL_COMPLETENESS_CHECK_SQL = _model_completeness_sql()

# Probabilities of the full and the pruned model side by side.
PRUNING_OUTPUTS_SQL = f"""
SELECT image_index, digit, f.probability AS probability_0, p.probability AS probability_1
FROM ({FORWARD_PASS_SQL}) f FULL JOIN ({PRUNED_FORWARD_PASS_SQL}) p USING (image_index, digit)"""
