"""Column expressions for time keys, strict parsing, labels and slices. All of them run in the JVM."""
