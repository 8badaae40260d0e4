"""Table locations, declared schemas, typed loaders and writers."""
