"""Multi-stage builds composed from the operators."""
