"""Generic DataFrame operators. All are independent of the flight domain and tolerate key skew."""
