"""Transit delay analysis by time, location and cause."""
