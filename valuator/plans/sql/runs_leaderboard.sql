-- Finished runs ranked by stored rmse within each experiment.
WITH lm AS (
    SELECT run_id, key, value FROM (
        SELECT run_id, key, value, row_number() OVER (PARTITION BY run_id, key ORDER BY logged_at DESC, value DESC) AS rn
        FROM run_metrics WHERE step = 0 AND key <> 'validation-rmse')
    WHERE rn = 1
),
rm AS (
    SELECT run_id, max(value) FILTER (WHERE key = 'r2') AS r2, max(value) FILTER (WHERE key = 'mape') AS mape,
           max(value) FILTER (WHERE key = 'mae') AS mae, max(value) FILTER (WHERE key = 'rmse') AS rmse
    FROM lm GROUP BY run_id
),
f AS (
    SELECT r.experiment, r.run_id, rm.rmse, rm.mae, rm.r2, rm.mape
    FROM model_runs r JOIN rm ON rm.run_id = r.run_id
    WHERE r.status = 'FINISHED' AND rm.rmse IS NOT NULL AND NOT isnan(rm.rmse)
),
pp AS (
    SELECT run_id, max(value) FILTER (WHERE key = 'max_depth') AS max_depth,
           max(value) FILTER (WHERE key = 'learning_rate') AS learning_rate
    FROM run_params GROUP BY run_id
)
SELECT f.experiment, CAST(row_number() OVER (PARTITION BY f.experiment ORDER BY f.rmse, f.run_id) AS INTEGER) AS rank,
       f.run_id, f.rmse, f.mae, f.r2, f.mape, pp.max_depth, pp.learning_rate
FROM f LEFT JOIN pp ON pp.run_id = f.run_id
