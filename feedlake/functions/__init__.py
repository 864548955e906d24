"""Column expressions for processing feed text. All use Spark built-in functions and run in the JVM."""
