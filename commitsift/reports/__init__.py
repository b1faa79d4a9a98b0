"""DataFrame functions for analysing repositories, commit histories, patterns and matches."""
