"""Column expressions (pure, JVM-side) used by the jobs."""
