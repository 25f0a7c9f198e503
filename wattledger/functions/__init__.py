"""Column expressions and Python helpers that run on executors."""
