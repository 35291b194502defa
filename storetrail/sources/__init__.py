"""Log sources and sinks: the raw file tree, its archive, and partitioned tables."""
