"""Generic DataFrame operators parameterized by keys, rules and columns, with no retail logic."""
