"""DataFrame transformations that define each warehouse table. This package performs no I/O."""
