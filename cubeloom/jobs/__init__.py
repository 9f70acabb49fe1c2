"""End-to-end jobs that read a source, apply operators and write the result to storage."""
