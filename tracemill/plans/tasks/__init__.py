"""Task lifecycle and run analysis."""
