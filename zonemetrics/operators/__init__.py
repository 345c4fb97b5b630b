"""DataFrame -> DataFrame operators: cleaning, spatial join, aggregates, marts, listings."""
