"""Domain-agnostic DataFrame operators that take keys, rules and dates as arguments."""
