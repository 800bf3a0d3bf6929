"""Sources: the landing tables and crawled JSON files."""
