SELECT DISTINCT * REPLACE (timezone('UTC', started_at) AS started_at, timezone('UTC', logged_at) AS logged_at),
       exit_code IS NOT DISTINCT FROM 0 AS passed
FROM test_runs
