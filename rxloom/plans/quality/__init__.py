"""Data-quality checks for rows that the loads would silently drop, duplicate or misinterpret."""
