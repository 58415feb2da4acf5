-- Mean split gain and split count per feature of every stored version.
WITH n AS (SELECT DISTINCT name, version, tree_id, node_id, feature, threshold, left_child, right_child, value, cover, gain, base_score FROM tree_nodes)
SELECT name, version, feature, avg(gain) AS gain, CAST(count(*) AS BIGINT) AS n_splits FROM n WHERE feature IS NOT NULL GROUP BY ALL
