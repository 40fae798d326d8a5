"""Business reports on hours, costs, projects and staff."""
