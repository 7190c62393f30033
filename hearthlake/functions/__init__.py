"""Column expressions that run entirely in the JVM.

Functions with a `_sql` suffix take and return SQL strings. This lets DataFrame code and SQL scripts
share one definition, and sends a wide projection to Spark in a single call.
"""
