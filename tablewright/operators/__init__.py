"""DataFrame transformations. Column names that start with an underscore are reserved for internal use."""
