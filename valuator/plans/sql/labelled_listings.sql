-- Current listings whose price is neither null nor NaN.
WITH current_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY ingested_at DESC, manufacturer DESC NULLS LAST, model DESC NULLS LAST, condition DESC NULLS LAST, fuel DESC NULLS LAST, transmission DESC NULLS LAST, drive DESC NULLS LAST, type DESC NULLS LAST, paint_color DESC NULLS LAST, state DESC NULLS LAST, year DESC NULLS LAST, car_age DESC NULLS LAST, odometer DESC NULLS LAST, price DESC NULLS LAST, posted_at DESC NULLS LAST) AS rn
        FROM (SELECT DISTINCT * FROM listings))
    WHERE rn = 1
)
SELECT listing_id, price FROM current_rows WHERE price IS NOT NULL AND NOT isnan(price)
