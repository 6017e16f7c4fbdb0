"""Shared column expressions for business rules and conversions. All of them run in the JVM."""
