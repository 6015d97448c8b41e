-- roc_curves: DuckDB check over the raw tables.
WITH preds AS (
    SELECT * FROM day_predictions
    QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY prediction_id) = 1
),
scored AS (SELECT * FROM preds WHERE label IS NOT NULL),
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
)
SELECT CASE class_id WHEN 0 THEN 'Normal' WHEN 1 THEN 'Drought' WHEN 2 THEN 'Flood' WHEN 3 THEN 'Heatwave' WHEN 4 THEN 'Cold' ELSE 'Class_' || CAST(class_id AS VARCHAR) END AS class_name, threshold, fpr, tpr FROM roc ORDER BY class_name, threshold DESC
