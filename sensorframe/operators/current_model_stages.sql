WITH events AS (SELECT DISTINCT ON (seq) * FROM model_versions ORDER BY seq),
stages AS (
  SELECT name, version, max({'s': seq, 'stage': stage, 'run_id': run_id, 'at': changed_at}) AS e, count(*) AS events
  FROM events GROUP BY name, version
),
current AS (
  SELECT name, version, e.stage AS stage, e.run_id AS run_id, e.at AS since, events FROM stages
)
SELECT * FROM current
