"""Readers for the registration exports and saved dashboard views."""

from regpanel.sources.tables import read_export, read_table
from regpanel.sources.panel import load_panel

__all__ = ["load_panel", "read_export", "read_table"]
