"""Customer jobs: staging, validation, addresses, the SCD Type 2 dimension and deduplication."""
