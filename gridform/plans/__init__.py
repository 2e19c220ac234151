"""The utility data model and the jobs composed from the operators."""
