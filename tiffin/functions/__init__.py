"""Column expressions for JSON strings, timezone-naive timestamps and decimal monetary amounts."""
