"""Column functions: description mapping, seasons and weeks, game JSON."""
