"""CSV export jobs that hash, deduplicate or simply repartition batch files by batch."""
