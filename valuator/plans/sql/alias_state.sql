-- Version behind each alias after replaying alias events in seq order.
WITH alias_now AS (
    SELECT name, alias, version, seq, changed_at FROM (
        SELECT *, row_number() OVER (PARTITION BY name, alias ORDER BY seq DESC) AS rn FROM alias_events)
    WHERE rn = 1 AND action = 'set'
)
SELECT name, alias, version, seq, changed_at FROM alias_now
