"""Sales-to-promotion matching and its downstream jobs."""
