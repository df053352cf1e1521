"""Scalar, array and aggregate column expressions.

All use Spark built-in functions and return the same result with ANSI mode on or off.
"""
