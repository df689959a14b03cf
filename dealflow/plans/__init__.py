"""Jobs: multi-step plans with side effects (snapshot refreshes, loads, the dashboard)."""
