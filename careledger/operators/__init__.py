"""DataFrame transformations: the clinic's business rules and their shared building blocks."""
