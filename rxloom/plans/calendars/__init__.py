"""Business-day calendar and sales-per-business-day metrics."""
