"""Reading source deliveries and the layered lake (raw, bronze, silver, gold)."""
