"""Jobs that connect the operators to inputs and outputs."""
