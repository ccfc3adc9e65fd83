"""DataFrame operators shared by the loads and the queries."""
