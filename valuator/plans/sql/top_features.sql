-- The 20 features of largest mean gain per stored version.
WITH n AS (SELECT DISTINCT name, version, tree_id, node_id, feature, threshold, left_child, right_child, value, cover, gain, base_score FROM tree_nodes),
g AS (SELECT name, version, feature, avg(gain) AS gain FROM n WHERE feature IS NOT NULL GROUP BY ALL)
SELECT name, version, CAST(rank AS INTEGER) AS rank, feature, gain FROM (
    SELECT *, row_number() OVER (PARTITION BY name, version ORDER BY gain DESC, feature) AS rank FROM g)
WHERE rank <= 20
