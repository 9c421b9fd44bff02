SELECT origin, arg_max(total, (time, total)) AS resume_total, (max(time) AT TIME ZONE 'UTC') AS as_of FROM load_stats WHERE time IS NOT NULL GROUP BY origin
