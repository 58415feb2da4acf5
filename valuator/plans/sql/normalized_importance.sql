-- Mean gains scaled to sum to one over each version's declared features.
WITH n AS (SELECT DISTINCT name, version, tree_id, node_id, feature, threshold, left_child, right_child, value, cover, gain, base_score FROM tree_nodes),
g AS (SELECT name, version, feature, avg(gain) AS gain FROM n WHERE feature IS NOT NULL GROUP BY ALL),
i AS (
    SELECT DISTINCT mi.name, mi.version, mi.feature FROM model_inputs mi
    WHERE EXISTS (SELECT 1 FROM n WHERE n.name = mi.name AND n.version = mi.version)
),
j AS (SELECT i.name, i.version, i.feature, coalesce(g.gain, 0.0) AS gain FROM i LEFT JOIN g USING (name, version, feature))
SELECT name, version, feature,
       CASE WHEN sum(gain) OVER (PARTITION BY name, version) <> 0 THEN gain / sum(gain) OVER (PARTITION BY name, version) ELSE 0.0 END AS importance
FROM j
