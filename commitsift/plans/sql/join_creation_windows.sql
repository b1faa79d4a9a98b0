SELECT repo_id, created_at, window_start FROM snapshot WHERE window_start IS NOT NULL
