-- roc_auc: DuckDB check over the raw tables.
WITH preds AS (
    SELECT * FROM day_predictions
    QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY prediction_id) = 1
),
scored AS (SELECT * FROM preds WHERE label IS NOT NULL),
classes AS (SELECT label AS c FROM scored UNION SELECT prediction FROM scored),
cm AS (
    SELECT a.c AS label, b.c AS prediction,
           (SELECT count(*) FROM scored s WHERE s.label = a.c AND s.prediction = b.c) AS row_count
    FROM classes a, classes b
),
stats AS (
    SELECT c.c AS class_id,
           (SELECT count(*) FROM scored s WHERE s.label = c.c AND s.prediction = c.c) AS tp,
           (SELECT count(*) FROM scored s WHERE s.label = c.c) AS support,
           (SELECT count(*) FROM scored s WHERE s.prediction = c.c) AS predicted
    FROM classes c
),
prf AS (
    SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
              CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall
    FROM stats
),
prf1 AS (
    SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM prf
),
scores AS (
    SELECT s.label, CAST(g.i - 1 AS INTEGER) AS class_id, s.probability[g.i] AS score
    FROM scored s, LATERAL (SELECT unnest(range(1, len(s.probability) + 1)) AS i) g
),
pts AS (
    SELECT class_id, score, count(*) FILTER (WHERE label = class_id) AS pos, count(*) FILTER (WHERE label <> class_id) AS neg
    FROM scores GROUP BY class_id, score
),
cum AS (
    SELECT class_id, score,
           sum(pos) OVER (PARTITION BY class_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
           sum(neg) OVER (PARTITION BY class_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
           sum(pos) OVER (PARTITION BY class_id) AS positives, sum(neg) OVER (PARTITION BY class_id) AS negatives
    FROM pts
),
roc AS (
    SELECT class_id, score AS threshold, fp / negatives AS fpr, tp / positives AS tpr
    FROM cum WHERE positives > 0 AND negatives > 0
),
auc AS (
    SELECT class_id, sum((fpr - prev_fpr) * (tpr + prev_tpr) / 2) AS auc FROM (
        SELECT class_id, fpr, tpr,
               coalesce(lag(fpr) OVER (PARTITION BY class_id ORDER BY threshold DESC), 0.0) AS prev_fpr,
               coalesce(lag(tpr) OVER (PARTITION BY class_id ORDER BY threshold DESC), 0.0) AS prev_tpr
        FROM roc) GROUP BY class_id
),
per_class AS (
    SELECT s.class_id, CASE s.class_id WHEN 0 THEN 'Normal' WHEN 1 THEN 'Drought' WHEN 2 THEN 'Flood' WHEN 3 THEN 'Heatwave' WHEN 4 THEN 'Cold' ELSE 'Class_' || CAST(s.class_id AS VARCHAR) END AS class_name, a.auc, s.support FROM stats s LEFT JOIN auc a USING (class_id)
)
SELECT class_name, auc, support FROM (
    SELECT class_id AS o, class_name, auc, support FROM per_class
    UNION ALL SELECT 1e18, 'weighted', sum(auc * support) / sum(support), coalesce(sum(support), 0)
    FROM per_class WHERE auc IS NOT NULL
) ORDER BY o
