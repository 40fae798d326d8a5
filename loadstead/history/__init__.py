"""Change tracking across extracts and point-in-time queries."""
