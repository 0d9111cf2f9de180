"""Statistical models. Features are window and group aggregates, and MLlib trains on the cluster."""
