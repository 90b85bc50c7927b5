WITH rf AS (
  SELECT file_id, n_rows, n_cols,
         CAST(regexp_extract(path, '/S([1-9][0-9]*)/[^/]*$', 1) AS INTEGER) - 1 AS subject,
         regexp_extract(path, '/(rest|squat|step)([1-9][0-9]*)_(acc|ppg)[.]mat$', 1) AS activity,
         CAST(regexp_extract(path, '/(rest|squat|step)([1-9][0-9]*)_(acc|ppg)[.]mat$', 2) AS INTEGER) AS record,
         regexp_extract(path, '/(rest|squat|step)([1-9][0-9]*)_(acc|ppg)[.]mat$', 3) AS sensor
  FROM sensor_files
  WHERE regexp_matches(path, '/S[1-9][0-9]*/(rest|squat|step)([1-9][0-9]*)_(acc|ppg)[.]mat$')
)
SELECT DISTINCT subject, activity, record, CAST(list_position(['rest', 'squat', 'step'], activity) - 1 AS INTEGER) AS label FROM rf
