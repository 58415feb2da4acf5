-- Trees, nodes, leaves, depth and base score of every stored version.
WITH RECURSIVE n AS (SELECT DISTINCT name, version, tree_id, node_id, feature, threshold, left_child, right_child, value, cover, gain, base_score FROM tree_nodes),
d(name, version, tree_id, node_id, depth) AS (
    SELECT name, version, tree_id, node_id, 0 FROM n WHERE node_id = 0
    UNION ALL
    SELECT c.name, c.version, c.tree_id, c.node_id, d.depth + 1
    FROM d JOIN n p ON p.name = d.name AND p.version = d.version AND p.tree_id = d.tree_id AND p.node_id = d.node_id
    JOIN n c ON c.name = p.name AND c.version = p.version AND c.tree_id = p.tree_id
           AND (c.node_id = p.left_child OR c.node_id = p.right_child)
    WHERE p.feature IS NOT NULL
),
md AS (SELECT name, version, max(depth) AS max_depth FROM d GROUP BY ALL)
SELECT n.name, n.version, CAST(count(DISTINCT tree_id) AS INTEGER) AS n_trees, CAST(count(*) AS BIGINT) AS n_nodes,
       CAST(count(*) FILTER (WHERE feature IS NULL) AS BIGINT) AS n_leaves, CAST(any_value(md.max_depth) AS INTEGER) AS max_depth,
       max(base_score) AS base_score, CAST(count(DISTINCT feature) AS INTEGER) AS n_features_used
FROM n LEFT JOIN md USING (name, version) GROUP BY n.name, n.version
