"""Generic DataFrame operators for event logs, parameterized by key columns, ordering columns and states."""
