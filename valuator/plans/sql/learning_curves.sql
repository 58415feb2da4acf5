-- Validation rmse per run and step, latest write wins, with the step-to-step gain.
WITH c AS (
    SELECT run_id, step, value AS rmse FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, step ORDER BY logged_at DESC, value DESC) AS rn
        FROM run_metrics WHERE key = 'validation-rmse')
    WHERE rn = 1
)
SELECT run_id, step, rmse, lag(rmse) OVER (PARTITION BY run_id ORDER BY step) - rmse AS improvement FROM c
