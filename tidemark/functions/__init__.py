"""Column expressions: key matching, the newest-change order and CSV line parsing."""
