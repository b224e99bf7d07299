"""The five overview queries for a trace."""
