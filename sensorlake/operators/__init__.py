"""DataFrame-to-DataFrame operators: realtime analytics, history analytics, quality rules,
resource discovery and CSV conversion."""
