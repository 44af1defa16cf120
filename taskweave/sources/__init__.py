"""Table catalog, change-feed and staging sources, and sinks."""
