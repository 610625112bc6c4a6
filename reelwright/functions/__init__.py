"""Column expressions. All use built-in Spark functions and are safe under ANSI mode."""
