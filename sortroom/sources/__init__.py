"""Input table sources and storage for models and job results."""
