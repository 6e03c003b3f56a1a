"""Summary, historical and approximate analytics queries."""
