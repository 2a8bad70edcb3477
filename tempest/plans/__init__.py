"""Named queries over the raw tables, and the command-line jobs."""
