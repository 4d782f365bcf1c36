"""Lake exports, time travel, and reconciliation with the feed."""
