WITH events AS (SELECT DISTINCT ON (seq) * FROM model_versions ORDER BY seq),
stages AS (
  SELECT name, version, max({'s': seq, 'stage': stage, 'run_id': run_id, 'at': changed_at}) AS e, count(*) AS events
  FROM events GROUP BY name, version
),
current AS (
  SELECT name, version, e.stage AS stage, e.run_id AS run_id, e.at AS since, events FROM stages
),
mine AS (SELECT * FROM current WHERE name = 'wrist-activity-lstm'),
top AS (SELECT max(version) AS v FROM mine),
moves AS (
  SELECT version, run_id, 'Archived' AS stage, 0 AS o FROM mine WHERE stage = 'Staging' AND version <> (SELECT v FROM top)
  UNION ALL
  SELECT version, run_id, 'Staging' AS stage, 1 AS o FROM mine WHERE version = (SELECT v FROM top) AND stage <> 'Staging'
)
SELECT 'wrist-activity-lstm' AS name, version, stage, run_id,
       CAST((SELECT coalesce(max(seq), 0) FROM events) + row_number() OVER (ORDER BY o, version) AS BIGINT) AS seq
FROM moves
