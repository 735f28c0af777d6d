"""Jobs on flow tables, composed from the operators. They take and return DataFrames."""
