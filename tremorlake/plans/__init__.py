"""DataFrame-to-DataFrame transformations that define the contents of the tables and reports."""
