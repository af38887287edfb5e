"""Column expressions that use only Spark built-ins, so they run inside the JVM."""
