"""Contact prediction from player tracking data."""
