-- Prediction of used_car_price version 13 for every current listing.
WITH RECURSIVE current_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY ingested_at DESC, manufacturer DESC NULLS LAST, model DESC NULLS LAST, condition DESC NULLS LAST, fuel DESC NULLS LAST, transmission DESC NULLS LAST, drive DESC NULLS LAST, type DESC NULLS LAST, paint_color DESC NULLS LAST, state DESC NULLS LAST, year DESC NULLS LAST, car_age DESC NULLS LAST, odometer DESC NULLS LAST, price DESC NULLS LAST, posted_at DESC NULLS LAST) AS rn
        FROM (SELECT DISTINCT * FROM listings))
    WHERE rn = 1
),
clean AS (
    SELECT listing_id,
        CASE WHEN lower(regexp_replace(coalesce(manufacturer, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) IN ('', 'nan', 'none') THEN 'unknown' ELSE lower(regexp_replace(coalesce(manufacturer, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) END AS manufacturer,
        CASE WHEN lower(regexp_replace(coalesce(model, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) IN ('', 'nan', 'none') THEN 'unknown' ELSE lower(regexp_replace(coalesce(model, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) END AS model,
        CASE WHEN lower(regexp_replace(coalesce(condition, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) IN ('', 'nan', 'none') THEN 'unknown' ELSE lower(regexp_replace(coalesce(condition, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) END AS condition,
        CASE WHEN lower(regexp_replace(coalesce(fuel, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) IN ('', 'nan', 'none') THEN 'unknown' ELSE lower(regexp_replace(coalesce(fuel, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) END AS fuel,
        CASE WHEN lower(regexp_replace(coalesce(transmission, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) IN ('', 'nan', 'none') THEN 'unknown' ELSE lower(regexp_replace(coalesce(transmission, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) END AS transmission,
        CASE WHEN lower(regexp_replace(coalesce(drive, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) IN ('', 'nan', 'none') THEN 'unknown' ELSE lower(regexp_replace(coalesce(drive, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) END AS drive,
        CASE WHEN lower(regexp_replace(coalesce(type, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) IN ('', 'nan', 'none') THEN 'unknown' ELSE lower(regexp_replace(coalesce(type, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) END AS type,
        CASE WHEN lower(regexp_replace(coalesce(paint_color, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) IN ('', 'nan', 'none') THEN 'unknown' ELSE lower(regexp_replace(coalesce(paint_color, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) END AS paint_color,
        CASE WHEN lower(regexp_replace(coalesce(state, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) IN ('', 'nan', 'none') THEN 'unknown' ELSE lower(regexp_replace(coalesce(state, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) END AS state,
        CASE WHEN isfinite(CASE WHEN regexp_full_match(regexp_replace(CAST(year AS VARCHAR), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(CAST(year AS VARCHAR), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(CAST(year AS VARCHAR), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')), '[+-]?(inf|infinity)') THEN (CASE WHEN starts_with(regexp_replace(CAST(year AS VARCHAR), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END) END) AND CASE WHEN regexp_full_match(regexp_replace(CAST(year AS VARCHAR), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(CAST(year AS VARCHAR), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(CAST(year AS VARCHAR), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')), '[+-]?(inf|infinity)') THEN (CASE WHEN starts_with(regexp_replace(CAST(year AS VARCHAR), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END) END > -2147483649 AND CASE WHEN regexp_full_match(regexp_replace(CAST(year AS VARCHAR), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(CAST(year AS VARCHAR), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(CAST(year AS VARCHAR), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')), '[+-]?(inf|infinity)') THEN (CASE WHEN starts_with(regexp_replace(CAST(year AS VARCHAR), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END) END < 2147483648 THEN CAST(trunc(CASE WHEN regexp_full_match(regexp_replace(CAST(year AS VARCHAR), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(CAST(year AS VARCHAR), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(CAST(year AS VARCHAR), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')), '[+-]?(inf|infinity)') THEN (CASE WHEN starts_with(regexp_replace(CAST(year AS VARCHAR), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END) END) AS INTEGER) END AS year,
        car_age,
        CASE WHEN regexp_full_match(regexp_replace(CAST(odometer AS VARCHAR), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(CAST(odometer AS VARCHAR), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(CAST(odometer AS VARCHAR), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')), '[+-]?(inf|infinity)') THEN (CASE WHEN starts_with(regexp_replace(CAST(odometer AS VARCHAR), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END) END AS odometer,
        CASE WHEN NOT isnan(price) THEN price END AS price
    FROM current_rows
),
inputs AS (
    SELECT DISTINCT position, feature, kind, fill_value FROM model_inputs WHERE name = 'used_car_price' AND version = '13'
),
vocab AS (
    SELECT feature, value, min(code) AS code FROM model_vocab WHERE name = 'used_car_price' AND version = '13' GROUP BY ALL
),
cat_long AS (
    SELECT listing_id, feature, value FROM (SELECT listing_id, manufacturer, model, condition, fuel, transmission, drive, type, paint_color, state FROM clean)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (manufacturer, model, condition, fuel, transmission, drive, type, paint_color, state))
),
num_long AS (
    SELECT listing_id, feature, value FROM (SELECT listing_id, CAST(year AS DOUBLE) AS year,
        CAST(car_age AS DOUBLE) AS car_age, CAST(odometer AS DOUBLE) AS odometer FROM clean)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (year, car_age, odometer))
),
feat AS (
    SELECT c.listing_id, c.feature, CAST(CAST(coalesce(v.code, -1) AS FLOAT) AS DOUBLE) AS x
    FROM cat_long c LEFT JOIN vocab v ON v.feature = c.feature AND v.value = c.value
    UNION ALL
    SELECT n.listing_id, n.feature, CAST(CAST(coalesce(n.value, i.fill_value) AS FLOAT) AS DOUBLE) AS x
    FROM num_long n JOIN inputs i ON i.feature = n.feature
),
nodes AS (
    SELECT DISTINCT tree_id, node_id, feature, threshold, left_child, right_child, value, base_score
    FROM tree_nodes WHERE name = 'used_car_price' AND version = '13'
),
walk(listing_id, tree_id, node_id) AS (
    SELECT l.listing_id, t.tree_id, 0
    FROM (SELECT DISTINCT listing_id FROM clean) l, (SELECT DISTINCT tree_id FROM nodes) t
    UNION ALL
    SELECT w.listing_id, w.tree_id,
           CASE WHEN f.x IS NULL OR isnan(f.x) OR f.x <= n.threshold THEN n.left_child ELSE n.right_child END
    FROM walk w
    JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id AND n.feature IS NOT NULL
    JOIN feat f ON f.listing_id = w.listing_id AND f.feature = n.feature
),
leaves AS (
    SELECT w.listing_id, w.tree_id, n.value
    FROM walk w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
    WHERE n.feature IS NULL
),
scored AS (
    SELECT listing_id, sum(value) + (SELECT max(base_score) FROM nodes) AS p FROM leaves GROUP BY listing_id
)
SELECT listing_id, p AS predicted_price FROM scored
