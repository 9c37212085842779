SELECT run_id, root_id, library_path, test_id, started_at,
       regexp_replace(coalesce(candidates[-1], ''), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
           AS summary,
       passed
FROM (
    SELECT *, [
        line FOR line IN string_split(concat(stdout, stderr), chr(10))
        IF regexp_matches(line, '\p{Nd} (failed|passed|xfailed|warnings)')
    ] AS candidates
    FROM {{_runs}}
)
