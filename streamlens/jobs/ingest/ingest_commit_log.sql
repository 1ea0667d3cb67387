-- uses: commit_lines
SELECT * EXCLUDE (is_deletion) FROM commit_lines WHERE NOT is_deletion
