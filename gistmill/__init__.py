"""Keywords, key phrases, summaries, topics and word counts for large article collections."""

__version__ = "0.1.0"
