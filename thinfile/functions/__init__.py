"""Column expressions. All use only built-in Spark functions, so they run in the JVM."""
