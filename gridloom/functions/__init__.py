"""Column expressions for the warehouse's scalar business rules, all evaluated in the JVM."""
