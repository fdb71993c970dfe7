"""Column-level building blocks: decoding, typing and unit conversion."""
