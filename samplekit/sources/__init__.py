"""Reading the warehouse tables and publishing results."""
