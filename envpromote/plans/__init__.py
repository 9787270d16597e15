"""Jobs that chain operators to update environments: stage changes, then publish atomically."""
