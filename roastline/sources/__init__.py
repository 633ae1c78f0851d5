"""Reading the shop tables and raw requests, and writing results back out."""
