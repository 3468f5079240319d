"""File exports: per-day and per-recording text files, day matrices and fatigue workbooks."""
