"""Read-only analyses of punctuality, airports, aircraft rotations and the route network."""
