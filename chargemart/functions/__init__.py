"""Column functions for numbers, money, labels and JSON pages. All are built-in expressions that run in the JVM."""
