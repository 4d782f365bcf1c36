"""Jobs that load the daily CSV drops into the price table."""
