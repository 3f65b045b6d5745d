"""I/O for source extracts, job outputs and intermediate results on shared storage."""
