"""Statistical models of attendance, demand, staff performance and patient identity."""
