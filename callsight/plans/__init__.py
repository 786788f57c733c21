"""Batch jobs that keep the stored result tables up to date."""
