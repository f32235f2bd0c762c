"""Column expressions built from Spark's own functions (they run inside whole-stage codegen)."""
