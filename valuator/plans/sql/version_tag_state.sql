-- Current value of every tag of every version.
SELECT name, version, key, value, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY name, version, key ORDER BY seq DESC) AS rn FROM version_tags)
WHERE rn = 1
