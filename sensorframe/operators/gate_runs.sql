WITH log AS (SELECT DISTINCT * FROM run_log),
per_run AS (
  SELECT run_id,
    arg_min(environment, (logged_at, environment)) AS environment,
    min(logged_at) AS first_logged_at,
    max({'t': logged_at, 'v': number}) FILTER (WHERE kind = 'metric' AND key = 'accuracy').v AS accuracy,
    coalesce(TRY_CAST(max({'t': logged_at, 'v': text}) FILTER (WHERE kind = 'param' AND key = 'accuracy_thresold').v AS DOUBLE), 0.3) AS threshold
  FROM log GROUP BY run_id
),
check_latest AS (
  SELECT run_id, key,
         max({'t': logged_at, 'f': coalesce(text <> 'Passed', true), 'v': text}).v AS text
  FROM log WHERE kind = 'check' AND key IN ('test_shape_input', 'test_shape_output', 'test_model_input', 'test_model_output', 'test_prediction_shape')
  GROUP BY run_id, key
),
checks AS (
  SELECT run_id, CAST(count(*) FILTER (WHERE text = 'Passed') AS INTEGER) AS checks_passed FROM check_latest GROUP BY run_id
),
gate AS (
  SELECT p.run_id, p.environment, p.first_logged_at, p.accuracy, p.threshold,
         CAST(coalesce(c.checks_passed, 0) AS INTEGER) AS checks_passed,
         coalesce(coalesce(c.checks_passed, 0) = 5 AND p.accuracy IS NOT NULL AND NOT isnan(p.accuracy) AND p.accuracy >= p.threshold, false) AS passed
  FROM per_run p LEFT JOIN checks c USING (run_id)
)
SELECT * FROM gate
