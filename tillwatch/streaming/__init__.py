"""Structured Streaming jobs over the order log, the text feed and the user feed."""
