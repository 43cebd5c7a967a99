"""DataFrame transformations for loading and reporting. None of them modifies a stored table."""
