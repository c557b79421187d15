"""Column expressions that need no shuffles or Python UDFs and ignore the session time zone."""
