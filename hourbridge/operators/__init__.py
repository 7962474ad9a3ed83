"""Generic DataFrame operators that take column names as arguments and do not depend on any specific table."""
