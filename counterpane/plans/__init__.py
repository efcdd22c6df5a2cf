"""Named queries and whole jobs built from the operators."""
