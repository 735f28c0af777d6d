"""Generic DataFrame operators that take column names and are independent of the flow schema."""
