"""Column expressions and per-key measures shared by the queries and jobs."""
