"""Table-in, table-out operators built on DataFrame primitives."""
