"""Column expressions: money, calendars, text parsing and display labels."""
