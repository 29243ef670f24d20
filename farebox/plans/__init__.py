"""Multi-step table builds composed from the operators."""
