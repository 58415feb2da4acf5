-- Inclusive r2 and mape bounds on every registered version.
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
vm AS (
    SELECT v.name, v.version, v.run_id, v.status, coalesce(rm.r2, 0.0) AS r2, coalesce(rm.mape, 999.0) AS mape, rm.mae, rm.rmse
    FROM (SELECT DISTINCT name, version, run_id, status FROM model_versions) v LEFT JOIN rm ON rm.run_id = v.run_id
),
g AS (SELECT name, version, r2, mape, CASE WHEN isnan(r2) THEN false ELSE r2 >= 0.75 END AS r2_ok,
       CASE WHEN isnan(mape) THEN false ELSE mape <= 60 END AS mape_ok,
       coalesce(status = 'READY', false) AS ready FROM vm)
SELECT name, version, r2, mape, r2_ok, mape_ok, ready, r2_ok AND mape_ok AND ready AS passed FROM g
