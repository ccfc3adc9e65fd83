"""The four star loads, the warehouse refresh and the analytical queries."""
