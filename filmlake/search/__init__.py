"""Search and ranking of titles, people and words, for a single query or a batch of queries."""
