"""Column expressions: pure ``Column -> Column`` building blocks, all built-in Spark."""
