"""Checks that detect and measure data quality issues. Repairs are handled by `cleaning`."""
