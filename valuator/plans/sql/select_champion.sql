-- Champion of every model after gating its latest version.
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
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY name ORDER BY CAST(trim(version) AS BIGINT) DESC) AS rn
        FROM (SELECT DISTINCT * FROM model_versions) WHERE regexp_full_match(trim(version), '[+-]?[0-9]{1,18}'))
    WHERE rn = 1
),
alias_now AS (
    SELECT name, alias, version, seq, changed_at FROM (
        SELECT *, row_number() OVER (PARTITION BY name, alias ORDER BY seq DESC) AS rn FROM alias_events)
    WHERE rn = 1 AND action = 'set'
),
g AS (
    SELECT l.name, l.version, l.status, coalesce(rm.r2, 0.0) AS r2, coalesce(rm.mape, 999.0) AS mape
    FROM latest l LEFT JOIN rm ON rm.run_id = l.run_id
),
p AS (SELECT name, version, CASE WHEN isnan(r2) THEN false ELSE r2 >= 0.75 END AS r2_ok,
       CASE WHEN isnan(mape) THEN false ELSE mape <= 60 END AS mape_ok,
       coalesce(status = 'READY', false) AS ready FROM g)
SELECT p.name, p.version AS latest,
       CASE WHEN p.r2_ok AND p.mape_ok AND p.ready THEN p.version ELSE a.version END AS champion,
       p.r2_ok AND p.mape_ok AND p.ready AS changed
FROM p LEFT JOIN (SELECT name, version FROM alias_now WHERE alias = 'champion') a ON a.name = p.name
