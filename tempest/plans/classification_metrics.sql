-- classification_metrics: DuckDB check over the raw tables.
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
)
SELECT sum(tp) / sum(support) AS accuracy, sum(precision * support) / sum(support) AS precision,
       sum(recall * support) / sum(support) AS recall, sum(f1 * support) / sum(support) AS f1, sum(support)::BIGINT AS support
FROM prf1
