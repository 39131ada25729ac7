"""End-to-end jobs: each reads its source tables or files, writes its tables
and returns the DataFrame a user would query next."""
