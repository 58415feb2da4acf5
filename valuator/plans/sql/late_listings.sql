-- Distinct raw rows ingested more than seven days after posting.
SELECT DISTINCT listing_id, posted_at, ingested_at,
       (epoch_us(ingested_at) - epoch_us(posted_at)) / 3600000000.0 AS delay_hours
FROM listings
WHERE epoch_us(ingested_at) - epoch_us(posted_at) > 7 * 24 * 3600000000
