"""Readers of the raw inputs and writers of stage tables."""
