"""Column expressions shared by the operators; all run inside the JVM except the JSON check."""
