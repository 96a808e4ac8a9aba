"""The film pipeline: cleaning plans for each source and the named queries built on them."""
