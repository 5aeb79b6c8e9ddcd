"""DataFrame-to-DataFrame operators: compaction, ranking, merges, capture, table state, checks and reports."""
