-- Repeats, versions and price change of every listing with more than one raw row.
WITH raw_counts AS (
    SELECT listing_id, count(*) AS n_rows FROM listings GROUP BY listing_id HAVING count(*) > 1
),
d AS (SELECT DISTINCT * FROM listings WHERE listing_id IN (SELECT listing_id FROM raw_counts)),
per AS (
    SELECT listing_id, count(*) AS n_distinct, min(ingested_at) AS first_ingested_at, max(ingested_at) AS kept_ingested_at
    FROM d GROUP BY listing_id
),
last_p AS (
    SELECT d.listing_id, count(*) AS n_last, first(price ORDER BY manufacturer DESC NULLS LAST, model DESC NULLS LAST, condition DESC NULLS LAST, fuel DESC NULLS LAST, transmission DESC NULLS LAST, drive DESC NULLS LAST, type DESC NULLS LAST, paint_color DESC NULLS LAST, state DESC NULLS LAST, year DESC NULLS LAST, car_age DESC NULLS LAST, odometer DESC NULLS LAST, price DESC NULLS LAST, posted_at DESC NULLS LAST) AS p FROM d JOIN per USING (listing_id)
    WHERE d.ingested_at = per.kept_ingested_at GROUP BY d.listing_id
),
first_p AS (
    SELECT d.listing_id, first(price ORDER BY manufacturer DESC NULLS LAST, model DESC NULLS LAST, condition DESC NULLS LAST, fuel DESC NULLS LAST, transmission DESC NULLS LAST, drive DESC NULLS LAST, type DESC NULLS LAST, paint_color DESC NULLS LAST, state DESC NULLS LAST, year DESC NULLS LAST, car_age DESC NULLS LAST, odometer DESC NULLS LAST, price DESC NULLS LAST, posted_at DESC NULLS LAST) AS p FROM d JOIN per USING (listing_id)
    WHERE d.ingested_at = per.first_ingested_at GROUP BY d.listing_id
)
SELECT r.listing_id, CAST(r.n_rows AS INTEGER) AS n_rows, CAST(per.n_distinct AS INTEGER) AS n_distinct,
       per.first_ingested_at, per.kept_ingested_at,
       CASE WHEN l.p IS NOT NULL AND f.p IS NOT NULL AND NOT isnan(l.p) AND NOT isnan(f.p) THEN l.p - f.p END AS price_change,
       l.n_last > 1 AS tie
FROM raw_counts r JOIN per USING (listing_id) JOIN last_p l USING (listing_id) JOIN first_p f USING (listing_id)
