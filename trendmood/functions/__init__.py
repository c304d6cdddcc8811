"""Column expressions and a few per-row helpers that run on executors."""
