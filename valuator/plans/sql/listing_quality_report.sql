-- Dirt profile of every raw listing column.
SELECT column_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_null AS BIGINT) AS n_null, CAST(n_sentinel AS BIGINT) AS n_sentinel,
       CAST(n_padded AS BIGINT) AS n_padded, CAST(n_upper AS BIGINT) AS n_upper, CAST(n_unparseable AS BIGINT) AS n_unparseable
FROM (
    SELECT 'manufacturer' AS column_name, count(*) AS n_rows, count(*) - count(manufacturer) AS n_null, count(*) FILTER (WHERE lower(regexp_replace(manufacturer, '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) IN ('', 'nan', 'none', 'null', 'n/a', 'unknown')) AS n_sentinel, count(*) FILTER (WHERE regexp_matches(manufacturer, '^[\pZ\x09-\x0d\x1c-\x1f\x85]|[\pZ\x09-\x0d\x1c-\x1f\x85]$')) AS n_padded, count(*) FILTER (WHERE regexp_matches(manufacturer, '\p{Lu}')) AS n_upper, 0 AS n_unparseable FROM listings
    UNION ALL
    SELECT 'model' AS column_name, count(*) AS n_rows, count(*) - count(model) AS n_null, count(*) FILTER (WHERE lower(regexp_replace(model, '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) IN ('', 'nan', 'none', 'null', 'n/a', 'unknown')) AS n_sentinel, count(*) FILTER (WHERE regexp_matches(model, '^[\pZ\x09-\x0d\x1c-\x1f\x85]|[\pZ\x09-\x0d\x1c-\x1f\x85]$')) AS n_padded, count(*) FILTER (WHERE regexp_matches(model, '\p{Lu}')) AS n_upper, 0 AS n_unparseable FROM listings
    UNION ALL
    SELECT 'condition' AS column_name, count(*) AS n_rows, count(*) - count(condition) AS n_null, count(*) FILTER (WHERE lower(regexp_replace(condition, '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) IN ('', 'nan', 'none', 'null', 'n/a', 'unknown')) AS n_sentinel, count(*) FILTER (WHERE regexp_matches(condition, '^[\pZ\x09-\x0d\x1c-\x1f\x85]|[\pZ\x09-\x0d\x1c-\x1f\x85]$')) AS n_padded, count(*) FILTER (WHERE regexp_matches(condition, '\p{Lu}')) AS n_upper, 0 AS n_unparseable FROM listings
    UNION ALL
    SELECT 'fuel' AS column_name, count(*) AS n_rows, count(*) - count(fuel) AS n_null, count(*) FILTER (WHERE lower(regexp_replace(fuel, '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) IN ('', 'nan', 'none', 'null', 'n/a', 'unknown')) AS n_sentinel, count(*) FILTER (WHERE regexp_matches(fuel, '^[\pZ\x09-\x0d\x1c-\x1f\x85]|[\pZ\x09-\x0d\x1c-\x1f\x85]$')) AS n_padded, count(*) FILTER (WHERE regexp_matches(fuel, '\p{Lu}')) AS n_upper, 0 AS n_unparseable FROM listings
    UNION ALL
    SELECT 'transmission' AS column_name, count(*) AS n_rows, count(*) - count(transmission) AS n_null, count(*) FILTER (WHERE lower(regexp_replace(transmission, '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) IN ('', 'nan', 'none', 'null', 'n/a', 'unknown')) AS n_sentinel, count(*) FILTER (WHERE regexp_matches(transmission, '^[\pZ\x09-\x0d\x1c-\x1f\x85]|[\pZ\x09-\x0d\x1c-\x1f\x85]$')) AS n_padded, count(*) FILTER (WHERE regexp_matches(transmission, '\p{Lu}')) AS n_upper, 0 AS n_unparseable FROM listings
    UNION ALL
    SELECT 'drive' AS column_name, count(*) AS n_rows, count(*) - count(drive) AS n_null, count(*) FILTER (WHERE lower(regexp_replace(drive, '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) IN ('', 'nan', 'none', 'null', 'n/a', 'unknown')) AS n_sentinel, count(*) FILTER (WHERE regexp_matches(drive, '^[\pZ\x09-\x0d\x1c-\x1f\x85]|[\pZ\x09-\x0d\x1c-\x1f\x85]$')) AS n_padded, count(*) FILTER (WHERE regexp_matches(drive, '\p{Lu}')) AS n_upper, 0 AS n_unparseable FROM listings
    UNION ALL
    SELECT 'type' AS column_name, count(*) AS n_rows, count(*) - count(type) AS n_null, count(*) FILTER (WHERE lower(regexp_replace(type, '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) IN ('', 'nan', 'none', 'null', 'n/a', 'unknown')) AS n_sentinel, count(*) FILTER (WHERE regexp_matches(type, '^[\pZ\x09-\x0d\x1c-\x1f\x85]|[\pZ\x09-\x0d\x1c-\x1f\x85]$')) AS n_padded, count(*) FILTER (WHERE regexp_matches(type, '\p{Lu}')) AS n_upper, 0 AS n_unparseable FROM listings
    UNION ALL
    SELECT 'paint_color' AS column_name, count(*) AS n_rows, count(*) - count(paint_color) AS n_null, count(*) FILTER (WHERE lower(regexp_replace(paint_color, '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) IN ('', 'nan', 'none', 'null', 'n/a', 'unknown')) AS n_sentinel, count(*) FILTER (WHERE regexp_matches(paint_color, '^[\pZ\x09-\x0d\x1c-\x1f\x85]|[\pZ\x09-\x0d\x1c-\x1f\x85]$')) AS n_padded, count(*) FILTER (WHERE regexp_matches(paint_color, '\p{Lu}')) AS n_upper, 0 AS n_unparseable FROM listings
    UNION ALL
    SELECT 'state' AS column_name, count(*) AS n_rows, count(*) - count(state) AS n_null, count(*) FILTER (WHERE lower(regexp_replace(state, '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) IN ('', 'nan', 'none', 'null', 'n/a', 'unknown')) AS n_sentinel, count(*) FILTER (WHERE regexp_matches(state, '^[\pZ\x09-\x0d\x1c-\x1f\x85]|[\pZ\x09-\x0d\x1c-\x1f\x85]$')) AS n_padded, count(*) FILTER (WHERE regexp_matches(state, '\p{Lu}')) AS n_upper, 0 AS n_unparseable FROM listings
    UNION ALL
    SELECT 'year' AS column_name, count(*) AS n_rows, count(*) - count(year) AS n_null, count(*) FILTER (WHERE lower(regexp_replace(year, '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) IN ('', 'nan', 'none', 'null', 'n/a', 'unknown')) AS n_sentinel, count(*) FILTER (WHERE regexp_matches(year, '^[\pZ\x09-\x0d\x1c-\x1f\x85]|[\pZ\x09-\x0d\x1c-\x1f\x85]$')) AS n_padded, count(*) FILTER (WHERE regexp_matches(year, '\p{Lu}')) AS n_upper, count(*) FILTER (WHERE year IS NOT NULL AND NOT coalesce(isfinite(CASE WHEN regexp_full_match(regexp_replace(CAST(year AS VARCHAR), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(CAST(year AS VARCHAR), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(CAST(year AS VARCHAR), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')), '[+-]?(inf|infinity)') THEN (CASE WHEN starts_with(regexp_replace(CAST(year AS VARCHAR), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END) END), false)) AS n_unparseable FROM listings
    UNION ALL
    SELECT 'car_age' AS column_name, count(*) AS n_rows, count(*) - count(car_age) AS n_null, 0 AS n_sentinel, 0 AS n_padded, 0 AS n_upper, 0 AS n_unparseable FROM listings
    UNION ALL
    SELECT 'odometer' AS column_name, count(*) AS n_rows, count(*) - count(odometer) AS n_null, count(*) FILTER (WHERE lower(regexp_replace(odometer, '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) IN ('', 'nan', 'none', 'null', 'n/a', 'unknown')) AS n_sentinel, count(*) FILTER (WHERE regexp_matches(odometer, '^[\pZ\x09-\x0d\x1c-\x1f\x85]|[\pZ\x09-\x0d\x1c-\x1f\x85]$')) AS n_padded, count(*) FILTER (WHERE regexp_matches(odometer, '\p{Lu}')) AS n_upper, count(*) FILTER (WHERE odometer IS NOT NULL AND NOT coalesce(isfinite(CASE WHEN regexp_full_match(regexp_replace(CAST(odometer AS VARCHAR), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(CAST(odometer AS VARCHAR), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(CAST(odometer AS VARCHAR), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')), '[+-]?(inf|infinity)') THEN (CASE WHEN starts_with(regexp_replace(CAST(odometer AS VARCHAR), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END) END), false)) AS n_unparseable FROM listings
    UNION ALL
    SELECT 'price' AS column_name, count(*) AS n_rows, count(*) - count(price) AS n_null, 0 AS n_sentinel, 0 AS n_padded, 0 AS n_upper, count(*) FILTER (WHERE isnan(price)) AS n_unparseable FROM listings
)
