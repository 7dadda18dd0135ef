"""Column expressions shared by the jobs. All are built-in functions and stay in the JVM."""
