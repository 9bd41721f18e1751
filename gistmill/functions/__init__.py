"""Column expressions. Everything here runs row by row inside the JVM and never shuffles."""
