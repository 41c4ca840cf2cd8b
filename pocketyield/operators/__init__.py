"""DataFrame operators: each takes and returns DataFrames and performs no action
except the size checks that decide whether a dimension may be broadcast."""
