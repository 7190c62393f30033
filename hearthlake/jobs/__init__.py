"""Idempotent jobs that read sources, publish tables and report their results."""
