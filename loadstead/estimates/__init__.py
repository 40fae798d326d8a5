"""Approximate analytics: sketches, Bloom filters and statistical models."""
