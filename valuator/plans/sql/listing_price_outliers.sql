-- Placeholder and absurd prices per cleaned manufacturer, and their share of all squared distance from the mean.
WITH current_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY ingested_at DESC, manufacturer DESC NULLS LAST, model DESC NULLS LAST, condition DESC NULLS LAST, fuel DESC NULLS LAST, transmission DESC NULLS LAST, drive DESC NULLS LAST, type DESC NULLS LAST, paint_color DESC NULLS LAST, state DESC NULLS LAST, year DESC NULLS LAST, car_age DESC NULLS LAST, odometer DESC NULLS LAST, price DESC NULLS LAST, posted_at DESC NULLS LAST) AS rn
        FROM (SELECT DISTINCT * FROM listings))
    WHERE rn = 1
),
labelled AS (
    SELECT CASE WHEN lower(regexp_replace(coalesce(manufacturer, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) IN ('', 'nan', 'none') THEN 'unknown' ELSE lower(regexp_replace(coalesce(manufacturer, 'unknown'), '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) END AS manufacturer, price,
        price BETWEEN 0 AND 9 AS placeholder, price > 1e8 AS extreme
    FROM current_rows WHERE price IS NOT NULL AND NOT isnan(price)
),
total AS (SELECT avg(price) AS m, var_pop(price) * count(*) AS squares FROM labelled)
SELECT manufacturer, count(*) AS n_labelled, count_if(placeholder) AS n_placeholder, count_if(extreme) AS n_extreme,
    avg(price) AS mean_price, avg(price) FILTER (NOT placeholder AND NOT extreme) AS mean_price_kept,
    sum(CASE WHEN placeholder OR extreme THEN (price - m) ** 2 ELSE 0 END) / nullif(any_value(squares), 0) AS squared_error_share
FROM labelled, total GROUP BY manufacturer
