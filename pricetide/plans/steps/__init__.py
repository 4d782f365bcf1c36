"""Individual steps of the load and export jobs, run in isolation to trace where a row was changed or dropped."""
