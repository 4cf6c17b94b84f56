"""Reports for maintenance planners and buyers."""
