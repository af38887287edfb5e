"""The sales fact table, conformed from staged sales and three outlet feeds, and its reports."""
