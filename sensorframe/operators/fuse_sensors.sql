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
)
, paired AS (
  SELECT subject, activity, record FROM rf GROUP BY subject, activity, record
  HAVING count(*) FILTER (WHERE sensor = 'acc') > 0 AND count(*) FILTER (WHERE sensor = 'ppg') > 0
)
SELECT subject, activity, record, idx, a.acc_x, a.acc_y, a.acc_z, p.ppg,
       a.idx IS NOT NULL AND p.idx IS NOT NULL AS matched
FROM acc a FULL JOIN ppg p USING (subject, activity, record, idx)
JOIN paired USING (subject, activity, record)
