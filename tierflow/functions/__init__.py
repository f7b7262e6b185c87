"""Column expressions. All are built-ins that give the same result in any session time zone or ANSI mode."""
