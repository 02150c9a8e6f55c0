"""DataFrame to DataFrame steps of the scanner."""
