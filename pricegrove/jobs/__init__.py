"""End-to-end jobs that persist their results. They never overwrite or delete existing data."""
