"""Spark SQL expressions shared by the operators. Each function returns a SQL string."""
