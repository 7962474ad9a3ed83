"""Reports and exports on logged and booked hours."""
