"""Format-preserving pseudonymization of PII and credentials, using only built-in Spark SQL functions."""
