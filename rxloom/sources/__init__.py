"""Source table readers and crash-safe output writers."""
