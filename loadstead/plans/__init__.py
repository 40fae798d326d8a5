"""Batch jobs that read raw tables and write target tables."""
