"""Column expressions: text preparation, salary parsing and calendar keys."""
