"""Jobs that read and write the warehouse, and the refresh pipeline that orchestrates them."""
