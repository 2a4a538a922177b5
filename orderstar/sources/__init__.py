"""Reading and writing the warehouse's tables."""
