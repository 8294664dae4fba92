"""Writers: stored panel tables and CSV / JSON exports with their metadata."""
