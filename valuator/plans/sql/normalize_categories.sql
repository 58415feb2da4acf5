-- Categories of each current listing under the training cleaning rule.
WITH current_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY ingested_at DESC, manufacturer DESC NULLS LAST, model DESC NULLS LAST, condition DESC NULLS LAST, fuel DESC NULLS LAST, transmission DESC NULLS LAST, drive DESC NULLS LAST, type DESC NULLS LAST, paint_color DESC NULLS LAST, state DESC NULLS LAST, year DESC NULLS LAST, car_age DESC NULLS LAST, odometer DESC NULLS LAST, price DESC NULLS LAST, posted_at DESC NULLS LAST) AS rn
        FROM (SELECT DISTINCT * FROM listings))
    WHERE rn = 1
)
SELECT listing_id,
       CASE WHEN lower(regexp_replace(coalesce(manufacturer, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) IN ('', 'nan', 'none') THEN 'unknown' ELSE lower(regexp_replace(coalesce(manufacturer, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) END AS manufacturer,
       CASE WHEN lower(regexp_replace(coalesce(model, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) IN ('', 'nan', 'none') THEN 'unknown' ELSE lower(regexp_replace(coalesce(model, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) END AS model,
       CASE WHEN lower(regexp_replace(coalesce(condition, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) IN ('', 'nan', 'none') THEN 'unknown' ELSE lower(regexp_replace(coalesce(condition, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) END AS condition,
       CASE WHEN lower(regexp_replace(coalesce(fuel, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) IN ('', 'nan', 'none') THEN 'unknown' ELSE lower(regexp_replace(coalesce(fuel, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) END AS fuel,
       CASE WHEN lower(regexp_replace(coalesce(transmission, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) IN ('', 'nan', 'none') THEN 'unknown' ELSE lower(regexp_replace(coalesce(transmission, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) END AS transmission,
       CASE WHEN lower(regexp_replace(coalesce(drive, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) IN ('', 'nan', 'none') THEN 'unknown' ELSE lower(regexp_replace(coalesce(drive, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) END AS drive,
       CASE WHEN lower(regexp_replace(coalesce(type, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) IN ('', 'nan', 'none') THEN 'unknown' ELSE lower(regexp_replace(coalesce(type, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) END AS type,
       CASE WHEN lower(regexp_replace(coalesce(paint_color, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) IN ('', 'nan', 'none') THEN 'unknown' ELSE lower(regexp_replace(coalesce(paint_color, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) END AS paint_color,
       CASE WHEN lower(regexp_replace(coalesce(state, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) IN ('', 'nan', 'none') THEN 'unknown' ELSE lower(regexp_replace(coalesce(state, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) END AS state
FROM current_rows
