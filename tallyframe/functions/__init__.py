"""Column expressions for quantities, headers, names and dates. All of them run in the JVM."""
