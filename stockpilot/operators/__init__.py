"""DataFrame -> DataFrame building blocks of the forecast and the inventory summary."""
