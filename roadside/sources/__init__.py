"""Reading raw deliveries and loading them into raw tables."""
