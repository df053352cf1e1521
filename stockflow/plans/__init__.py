"""Retail business logic, with one package per subject area.

Each package's modules define DataFrame transformations. Its ``queries`` module runs them on a directory of
raw feeds, and its ``.sql`` files provide equivalent reference queries for the tests.
"""
