"""Read git histories as DataFrames. Executors need the ``git`` binary and a shared mount."""
