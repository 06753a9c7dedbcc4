"""Row-level expressions, built as Spark SQL strings so that they are composable and run in the JVM."""
