"""Licence notice detection with ordered signature rules, using only Spark SQL functions."""
