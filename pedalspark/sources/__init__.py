"""Table readers, feed data sources and decoders of landed responses."""
