"""Jobs: the bronze, silver and gold refreshes and the reports built on them."""
