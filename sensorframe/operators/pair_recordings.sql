WITH rf AS (
  SELECT file_id, n_rows, n_cols,
         CAST(regexp_extract(path, '/S([1-9][0-9]*)/[^/]*$', 1) AS INTEGER) - 1 AS subject,
         regexp_extract(path, '/(rest|squat|step)([1-9][0-9]*)_(acc|ppg)[.]mat$', 1) AS activity,
         CAST(regexp_extract(path, '/(rest|squat|step)([1-9][0-9]*)_(acc|ppg)[.]mat$', 2) AS INTEGER) AS record,
         regexp_extract(path, '/(rest|squat|step)([1-9][0-9]*)_(acc|ppg)[.]mat$', 3) AS sensor
  FROM sensor_files
  WHERE regexp_matches(path, '/S[1-9][0-9]*/(rest|squat|step)([1-9][0-9]*)_(acc|ppg)[.]mat$')
)
SELECT subject, activity, record,
       min(file_id) FILTER (WHERE sensor = 'acc') AS acc_file_id,
       min(file_id) FILTER (WHERE sensor = 'ppg') AS ppg_file_id,
       CASE WHEN count(*) FILTER (WHERE sensor = 'acc') > 0 AND count(*) FILTER (WHERE sensor = 'ppg') > 0 THEN 'paired'
            WHEN count(*) FILTER (WHERE sensor = 'acc') > 0 THEN 'acc_only' ELSE 'ppg_only' END AS status
FROM rf GROUP BY subject, activity, record
