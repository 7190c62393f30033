"""Source-to-target reconciliation using row comparisons, partition checksums, totals and SQL scripts."""
