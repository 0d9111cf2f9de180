"""Hospital matching: entity resolution across keys, and geographic proximity."""
