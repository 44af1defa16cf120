"""Vocabularies and reusable column expressions."""
