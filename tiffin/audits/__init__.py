"""Data quality audits for sources and loads: rejects, gaps, conflicts and reconciliations."""
