-- Periods each version held the champion alias, with its stored metrics.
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
ch AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY name ORDER BY seq) AS valid_to FROM alias_events WHERE alias = 'champion'
)
SELECT ch.name, ch.seq, ch.version, ch.changed_at AS valid_from, ch.valid_to,
       coalesce(vm.r2, 0.0) AS r2, coalesce(vm.mape, 999.0) AS mape
FROM ch LEFT JOIN vm ON vm.name = ch.name AND vm.version = ch.version
WHERE ch.action = 'set'
