"""Writers for CSV exports, catalog tables and views."""
