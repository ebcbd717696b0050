"""Log sources: stored tables, CSV exports and the log topic."""
