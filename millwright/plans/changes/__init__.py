"""Jobs that update stored tables when their sources change and report the impact of those changes."""
