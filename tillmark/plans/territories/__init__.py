"""Sales territories."""
