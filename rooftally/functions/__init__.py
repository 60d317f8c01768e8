"""Column expressions: each works on one row, runs in the JVM and starts no job."""
