"""Plans built from the generic operators: normaliser, reports, loads and validation."""
