"""Batch jobs that read from input paths and publish their output atomically."""
