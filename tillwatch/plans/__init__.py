"""Named jobs: each takes a session and the folder holding the input tables."""
