"""General table operators: strict columns, unions, repairs, dense ids, key swaps, checks."""
