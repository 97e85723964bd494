"""Reports on clubs, players and the transfer market."""
