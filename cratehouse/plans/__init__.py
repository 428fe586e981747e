"""Batch jobs that read and write the stored layers of a lakehouse."""
