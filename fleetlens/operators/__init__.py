"""DataFrame -> DataFrame transforms; each accepts batch and streaming input."""
