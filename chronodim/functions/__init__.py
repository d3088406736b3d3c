"""Column expressions shared by the operators (all JVM built-ins, no Python UDFs)."""
