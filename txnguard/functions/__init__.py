"""Column expressions shared by batch and stream jobs; all run inside the JVM."""
