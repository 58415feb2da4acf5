-- Highest integer version of every model name.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY name ORDER BY CAST(trim(version) AS BIGINT) DESC) AS rn
        FROM (SELECT DISTINCT * FROM model_versions) WHERE regexp_full_match(trim(version), '[+-]?[0-9]{1,18}'))
    WHERE rn = 1
)
SELECT name, version, run_id, status, source, created_at FROM latest
