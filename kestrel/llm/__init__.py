"""Preparing web-scale text for language models: filters, de-duplication, scoring and tokens."""
