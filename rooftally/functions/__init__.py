"""Column expressions that use only built-in Spark functions, so they run as generated JVM code."""
