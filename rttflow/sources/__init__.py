"""Readers for delivered extracts, the delivery manifest and the geography lookup."""
