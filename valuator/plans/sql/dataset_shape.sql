-- Row counts of the raw, current, labelled, train and test scopes.
WITH current_rows AS (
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
lab AS (SELECT count(*) AS n FROM clean WHERE price IS NOT NULL)
SELECT scope, CAST(n_rows AS BIGINT) AS n_rows, 12 AS n_features FROM (
    SELECT 'raw' AS scope, (SELECT count(*) FROM listings) AS n_rows
    UNION ALL SELECT 'current', (SELECT count(*) FROM clean)
    UNION ALL SELECT 'labelled', (SELECT n FROM lab)
    UNION ALL SELECT 'train', (SELECT n - CAST(ceil(0.2 * n) AS BIGINT) FROM lab)
    UNION ALL SELECT 'test', (SELECT CAST(ceil(0.2 * n) AS BIGINT) FROM lab)
)
