"""Client mart deduplication, segment history and identity resolution."""
