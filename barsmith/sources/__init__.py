"""Readers of the raw tables and the clean tables derived from them."""
