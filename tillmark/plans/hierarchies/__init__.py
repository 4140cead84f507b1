"""Product, store and vendor hierarchy jobs."""
