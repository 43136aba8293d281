"""Column expressions. All use built-in Spark functions rather than Python UDFs, so rows stay in the JVM."""
