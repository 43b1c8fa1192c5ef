"""Column expressions. Each takes and returns ``Column`` objects and runs inside the JVM."""
