"""Column expressions for typed JSON fields, timezone-naive timestamps and courier pay."""
