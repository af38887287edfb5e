"""Ring chart geometry as tables, for dashboards that can only render points and bands."""
