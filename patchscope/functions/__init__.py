"""Column expressions: every rule here stays inside Spark's code-generated plan."""
