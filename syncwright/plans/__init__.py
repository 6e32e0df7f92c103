"""Jobs over a workspace: read-only queries, copy and sync pipelines, reports."""
