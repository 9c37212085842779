SELECT * REPLACE (timezone('UTC', started_at) AS started_at, timezone('UTC', ended_at) AS ended_at),
       exit_code IS NOT DISTINCT FROM 0 AS succeeded,
       row_number() OVER (assignment ORDER BY started_at, attempt_id) AS number,
       count(*) OVER assignment AS n_attempts
FROM (SELECT DISTINCT * FROM fill_attempts)
WINDOW assignment AS (PARTITION BY launch_id, root_id, library_path, rel_path)
