"""Column expressions: built-in Spark functions only, so they stay in the JVM
and inside whole-stage code generation."""
