"""Reporting jobs, one module per domain: trips, shop, retail, staff, people, inventory, clicks."""
