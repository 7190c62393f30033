"""Data sources (landing zone files, a warehouse and a paginated API) and their configuration."""
