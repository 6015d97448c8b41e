-- top_predictions: DuckDB check over the raw tables.
WITH preds AS (
    SELECT * FROM day_predictions
    QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY prediction_id) = 1
),
scored AS (SELECT * FROM preds WHERE label IS NOT NULL),
ranked AS (
    SELECT s.prediction_id, CAST(g.i - 1 AS INTEGER) AS class_id, s.probability[g.i] AS probability
    FROM preds s, LATERAL (SELECT unnest(range(1, len(s.probability) + 1)) AS i) g
)
SELECT prediction_id, CAST(rank AS INTEGER) AS rank, CASE class_id WHEN 0 THEN 'Normal' WHEN 1 THEN 'Drought' WHEN 2 THEN 'Flood' WHEN 3 THEN 'Heatwave' WHEN 4 THEN 'Cold' ELSE 'Class_' || CAST(class_id AS VARCHAR) END AS event_type, probability FROM (
    SELECT *, row_number() OVER (PARTITION BY prediction_id ORDER BY probability DESC, class_id ASC) AS rank FROM ranked
) WHERE rank <= 3
