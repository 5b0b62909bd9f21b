WITH tried AS (
    SELECT request_id, cube_id, source_rank,
        len(json_keys(if(json_valid(body), body, '{}') -> 'value')) AS entries,
        row_number() OVER (PARTITION BY request_id ORDER BY source_rank, cube_id) - 1 AS ahead
    FROM indicator_cubes
)
SELECT request_id, count(*) AS alternatives,
    arg_min(cube_id, ahead) FILTER (entries > 0) AS chosen_cube_id,
    arg_min(source_rank, ahead) FILTER (entries > 0) AS chosen_rank,
    arg_min(entries, ahead) FILTER (entries > 0) AS entry_count,
    coalesce(min(ahead) FILTER (entries > 0), count(*)) AS failed_before,
    CASE WHEN chosen_cube_id IS NULL THEN 'failed' WHEN failed_before = 0 THEN 'primary'
        ELSE 'fallback' END AS outcome
FROM tried
GROUP BY request_id
