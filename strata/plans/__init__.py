"""Layer flows: bronze, silver and gold tables, and the project and layer schemas that hold them."""
