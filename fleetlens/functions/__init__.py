"""Column expressions shared by the operators (JSON fields, casts, keys, addresses)."""
