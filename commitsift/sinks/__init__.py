"""Output writers. Existing files are never deleted or overwritten."""
