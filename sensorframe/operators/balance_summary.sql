WITH rf AS (
  SELECT file_id, n_rows, n_cols,
         CAST(regexp_extract(path, '/S([1-9][0-9]*)/[^/]*$', 1) AS INTEGER) - 1 AS subject,
         regexp_extract(path, '/(rest|squat|step)([1-9][0-9]*)_(acc|ppg)[.]mat$', 1) AS activity,
         CAST(regexp_extract(path, '/(rest|squat|step)([1-9][0-9]*)_(acc|ppg)[.]mat$', 2) AS INTEGER) AS record,
         regexp_extract(path, '/(rest|squat|step)([1-9][0-9]*)_(acc|ppg)[.]mat$', 3) AS sensor
  FROM sensor_files
  WHERE regexp_matches(path, '/S[1-9][0-9]*/(rest|squat|step)([1-9][0-9]*)_(acc|ppg)[.]mat$')
),
acc AS (
  SELECT r.subject, r.activity, r.record, a.row_no AS idx,
         max(coalesce(a.acc_x, 'NaN'::DOUBLE)) AS acc_x,
         max(coalesce(a.acc_y, 'NaN'::DOUBLE)) AS acc_y,
         max(coalesce(a.acc_z, 'NaN'::DOUBLE)) AS acc_z,
         count(*) AS landed
  FROM acc_samples a JOIN rf r ON a.file_id = r.file_id AND r.sensor = 'acc'
  GROUP BY r.subject, r.activity, r.record, a.row_no
),
ppg AS (
  SELECT r.subject, r.activity, r.record, p.row_no AS idx,
         max(coalesce(p.ppg, 'NaN'::DOUBLE)) AS ppg,
         count(*) AS landed
  FROM ppg_samples p JOIN rf r ON p.file_id = r.file_id AND r.sensor = 'ppg'
  GROUP BY r.subject, r.activity, r.record, p.row_no
),
shapes AS (
  SELECT subject, activity, record,
         min(file_id) FILTER (WHERE sensor = 'acc') AS acc_file_id,
         min(file_id) FILTER (WHERE sensor = 'ppg') AS ppg_file_id,
         min(n_rows) FILTER (WHERE sensor = 'acc') AS acc_n,
         min(n_rows) FILTER (WHERE sensor = 'ppg') AS ppg_n
  FROM rf GROUP BY subject, activity, record
),
acc_stats AS (
  SELECT subject, activity, record, count(*) AS acc_rows, min(idx) AS acc_min, max(idx) AS acc_max
  FROM acc GROUP BY subject, activity, record
),
ppg_stats AS (
  SELECT subject, activity, record, count(*) AS ppg_rows, min(idx) AS ppg_min, max(idx) AS ppg_max
  FROM ppg GROUP BY subject, activity, record
),
status AS (
  SELECT s.subject, s.activity, s.record,
         CASE
           WHEN s.acc_file_id IS NULL OR s.ppg_file_id IS NULL THEN 'orphan'
           WHEN coalesce(a.acc_rows, 0) = 0 OR coalesce(p.ppg_rows, 0) = 0 THEN 'no_rows'
           WHEN NOT coalesce(a.acc_rows = s.acc_n AND a.acc_min = 0 AND a.acc_max = s.acc_n - 1, false)
             OR NOT coalesce(p.ppg_rows = s.ppg_n AND p.ppg_min = 0 AND p.ppg_max = s.ppg_n - 1, false)
             THEN 'row_gap'
           WHEN s.acc_n <> s.ppg_n THEN 'length_mismatch'
         END AS reason,
         CASE WHEN s.acc_file_id IS NULL THEN 0 ELSE coalesce(a.acc_rows, 0) END AS acc_rows,
         CASE WHEN s.ppg_file_id IS NULL THEN 0 ELSE coalesce(p.ppg_rows, 0) END AS ppg_rows
  FROM shapes s
  LEFT JOIN acc_stats a USING (subject, activity, record)
  LEFT JOIN ppg_stats p USING (subject, activity, record)
),
samples AS (
  SELECT a.subject, a.activity, CAST(list_position(['rest', 'squat', 'step'], a.activity) - 1 AS INTEGER) AS label, a.record, a.idx,
         a.acc_x, a.acc_y, a.acc_z, p.ppg
  FROM acc a
  JOIN ppg p USING (subject, activity, record, idx)
  JOIN status s ON s.subject = a.subject AND s.activity = a.activity AND s.record = a.record
  WHERE s.reason IS NULL
),
lengths AS (
  SELECT subject, activity, label, record, count(*) AS samples,
         CASE WHEN count(*) >= 1200 THEN (count(*) - 1200) // 600 + 1 ELSE 0 END AS windows
  FROM samples GROUP BY subject, activity, label, record
),
per_class AS (
  SELECT subject, label, CAST(sum(windows) AS BIGINT) AS windows FROM lengths GROUP BY subject, label HAVING sum(windows) > 0
),
balance AS (
  SELECT subject, label, windows,
         coalesce(max(windows) FILTER (WHERE label = 0) OVER (PARTITION BY subject), 0) AS n0,
         max(windows) OVER (PARTITION BY subject) AS top
  FROM per_class
),
factors AS (
  SELECT subject, label, windows,
         top <= n0 AS majority_ok,
         CASE WHEN label = 0 THEN 1 ELSE n0 // windows END AS multiplier,
         CASE WHEN subject IN (0, 1, 2, 3, 4) THEN (CASE WHEN label = 0 THEN 1 ELSE n0 // windows END) ELSE 1 END AS applied
  FROM balance
)
, names AS (SELECT DISTINCT subject, label, activity FROM samples)
SELECT subject, activity, label, CAST(windows AS BIGINT) AS before, CAST(applied AS BIGINT) AS multiplier,
       CAST(windows * applied AS BIGINT) AS after
FROM factors JOIN names USING (subject, label)
