"""Streaming loads of the warehouse."""
