"""Storage for results and intermediate tables. Paths may be on any Hadoop-compatible file system."""
