"""Readers for raw inputs and landing zones."""
