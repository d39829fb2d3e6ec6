"""Readers: the raw chat export, landed endpoint replies and the load log."""
