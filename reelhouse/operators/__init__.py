"""Generic DataFrame operators: cleaning, modelling, keys, skew, graphs, sketches, layout."""
