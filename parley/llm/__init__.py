"""Preparing text for language-model training: filters, copies, secrets, tokens."""
