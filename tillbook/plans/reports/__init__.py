"""Standard reports on booked sales, using uncleaned completed orders, exact amounts and calendar years."""
