"""Data quality reports on run history and on records a load would drop, distort or reject."""
