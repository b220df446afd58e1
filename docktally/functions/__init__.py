"""Row-level formulas, written as Spark SQL expressions so that they compile to JVM code."""
