"""The analytic table and user-facing statistics, dashboards and lookups."""
