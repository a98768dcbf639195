"""Input schemas, readers, writers and shared storage utilities."""
