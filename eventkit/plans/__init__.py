"""End-to-end jobs: each reads the input tables under a folder, composes the
operators, and returns the result DataFrame (optionally writing it)."""
