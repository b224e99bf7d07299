"""Column expressions shared by the analyses. All use Spark built-ins, with no Python UDFs."""
