"""Jobs and reports built from sources, functions and operators."""
