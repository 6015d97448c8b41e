-- present_classes: DuckDB check over the raw tables.
WITH preds AS (
    SELECT * FROM day_predictions
    QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY prediction_id) = 1
),
scored AS (SELECT * FROM preds WHERE label IS NOT NULL),
ids AS (SELECT label AS class_id FROM scored UNION SELECT prediction FROM scored)
SELECT class_id, CASE class_id WHEN 0 THEN 'Normal' WHEN 1 THEN 'Drought' WHEN 2 THEN 'Flood' WHEN 3 THEN 'Heatwave'
                               WHEN 4 THEN 'Cold' ELSE 'Class_' || CAST(class_id AS VARCHAR) END AS class_name
FROM ids ORDER BY class_id
