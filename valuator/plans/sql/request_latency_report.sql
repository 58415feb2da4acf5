-- Delay from sending to arrival per endpoint and UTC hour of sending, over
-- distinct requests; late means more than one day after sending.
WITH r AS (
    SELECT DISTINCT request_id, endpoint, sent_at, received_at FROM score_requests
), d AS (
    SELECT endpoint,
           CAST(floor(epoch_us(sent_at) / 3600000000) AS BIGINT) AS hour_start,
           (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS delay_s
    FROM r
)
SELECT endpoint,
       DATE '1970-01-01' + CAST(floor(hour_start / 24) AS INTEGER) AS day,
       CAST(((hour_start % 24) + 24) % 24 AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS n_requests,
       avg(delay_s) AS mean_delay_s,
       max(delay_s) AS max_delay_s,
       CAST(count(*) FILTER (WHERE delay_s > 86400) AS BIGINT) AS n_late,
       CAST(count(*) FILTER (WHERE delay_s > 86400) AS BIGINT) / count(*) AS late_share
FROM d
GROUP BY endpoint, hour_start
