"""Column expressions that require no shuffle and run no Python on executors."""
