"""Lazy DataFrame operators over the prepared charge table."""
