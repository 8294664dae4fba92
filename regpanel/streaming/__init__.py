"""Keeping stored results current while export files keep arriving."""
