"""Credit, risk and fraud reports that complement the five data marts."""
