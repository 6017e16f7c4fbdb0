-- Task success per run and track, per run, and overall.
SELECT
    CASE grouping(run_id, track) WHEN 0 THEN 'track' WHEN 1 THEN 'run' ELSE 'all' END AS scope,
    run_id, track,
    count(*) AS total_tasks,
    count(*) FILTER (success) AS successful_tasks,
    (coalesce((2000 * successful_tasks + total_tasks) // nullif(2 * total_tasks, 0), 0) * 0.1)::DECIMAL(4, 1)
        AS success_rate
FROM task_runs
GROUP BY ROLLUP (run_id, track)
