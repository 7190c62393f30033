"""Table storage and incremental update operations."""
