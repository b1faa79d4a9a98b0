SELECT DISTINCT repo_url, project_name FROM history
