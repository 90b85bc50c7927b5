SELECT path,
       CASE WHEN strpos(substr(path, length('/data/wristlab/raw/') + 1), '/') > 0
            THEN split_part(substr(path, length('/data/wristlab/raw/') + 1), '/', 1) END AS folder,
       regexp_extract(path, '[^/]*$', 0) AS file_name,
       size_bytes, modified_at
FROM sensor_files
WHERE starts_with(path, '/data/wristlab/raw/')
