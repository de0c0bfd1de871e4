"""DataFrame transformations: data models, data-quality checks and shared building blocks."""
