"""Data sources and storage backends."""
