-- uses: commit_lines
SELECT run_id, group_name, topic, part_no, line_no, committed_offset, commit_ms
FROM commit_lines
QUALIFY line_no = max(line_no) OVER (PARTITION BY run_id, group_name, topic, part_no) AND NOT is_deletion
