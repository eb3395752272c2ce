"""Scalar functions, written as Spark SQL expressions so that they run in generated JVM code."""
