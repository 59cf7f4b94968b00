"""Generic DataFrame operators that take columns as arguments and are independent of the order domain."""
