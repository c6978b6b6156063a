"""Column expressions. All are built-ins, and none depends on the session time zone."""
