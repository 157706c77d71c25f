"""Reports and fraud signals over the cleansed payments."""
