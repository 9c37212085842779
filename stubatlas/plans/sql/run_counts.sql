SELECT run_id, counts[1] AS n_passed, counts[2] AS n_failed, counts[3] AS n_skipped, counts[4] AS n_xfailed,
       counts[5] AS n_warnings, counts[6] AS n_errors,
       try_cast(regexp_extract(summary, ' in (\d{1,9}(\.\d+)?)s', 1) AS DOUBLE) AS seconds
FROM (
    SELECT *, CASE WHEN summary <> '' THEN [
        coalesce(try_cast(regexp_extract(summary, '(^|\D)(\d{1,9}) ' || word, 2) AS BIGINT), 0)
        FOR word IN ['passed', 'failed', 'skipped', 'xfailed', 'warning', 'error']
    ] END AS counts
    FROM {{run_summary}}
)
