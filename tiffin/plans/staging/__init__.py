"""The staging layer: the current state of every source, with minimal transformation."""
