"""Column expressions shared by the batch and streaming jobs; all run inside the JVM."""
