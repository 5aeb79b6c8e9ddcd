"""Where data comes from and goes to: feed folders, the landing log, table folders and run workspaces."""
