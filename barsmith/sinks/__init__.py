"""Keyed table writers used by batch merges and streams."""
