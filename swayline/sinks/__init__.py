"""Writers for durable tables, named files and merged exports."""
