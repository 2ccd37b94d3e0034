"""Report, quality, loading and model jobs, each a function returning a DataFrame."""
