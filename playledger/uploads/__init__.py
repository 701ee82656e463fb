"""Load uploaded saved files into staged and merged session records."""
