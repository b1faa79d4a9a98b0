"""Spark MLlib models trained on manual reviews and previous mining results."""
