-- The commits of the job's group that committed last in each run.
-- uses: commit_lines
SELECT run_id, line_no, group_name, part_no, committed_offset, commit_ms
FROM commit_lines
WHERE NOT is_deletion AND starts_with(group_name, 'benchmark-group')
QUALIFY group_name = arg_max(group_name, line_no) OVER (PARTITION BY run_id)
