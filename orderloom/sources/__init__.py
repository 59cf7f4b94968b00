"""Data sources and sinks: deliveries, the Bronze store, warehouses and the run log."""
