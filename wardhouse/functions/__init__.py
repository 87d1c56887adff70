"""Spark SQL expression builders. They return SQL strings so that models can be declared as column lists."""
