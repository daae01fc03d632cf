"""Jobs: compositions of operators, sources and sinks into the layer builds,
refreshes, loads and reports a data team runs."""
