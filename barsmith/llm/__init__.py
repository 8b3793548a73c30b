"""Operators for preparing language-model training text with Spark.

Each module holds one operator as ``DataFrame -> DataFrame`` functions with
every parameter exposed.  ``queries`` applies them to whole tables.  Nothing
outside this subpackage imports it.
"""
