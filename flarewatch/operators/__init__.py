"""DataFrame-in / DataFrame-out operators; none of them reads a path."""
